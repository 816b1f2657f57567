-- Integer k-means by comparing every vector with every centroid: sixteen clusters, three iterations.
WITH RECURSIVE kept AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
components AS (
    SELECT vec_id, unnest(range(64)) AS position, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x FROM kept
),
seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster
    FROM kept QUALIFY cluster < 16
),
centroids(iteration, cluster, position, centre) AS (
    SELECT 0, cluster, position, x FROM seeds JOIN components USING (vec_id)
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, cluster, sum((x - centre) * (x - centre)) AS distance
            FROM components JOIN centroids USING (position) GROUP BY ALL
        ),
        nearest AS (SELECT vec_id, arg_min(cluster, (distance, cluster)) AS cluster FROM distances GROUP BY ALL),
        sums AS (
            SELECT cluster, position, sum(x) AS total, count(*) AS n
            FROM nearest JOIN components USING (vec_id) GROUP BY ALL
        )
        SELECT iteration + 1, cluster, position, coalesce((total - (total % n + n) % n) // n, centre)::BIGINT
        FROM centroids LEFT JOIN sums USING (cluster, position)
        WHERE iteration < 3
    )
),
final AS (FROM centroids WHERE iteration = 3),
assigned AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN final USING (position)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
digests AS (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY position)) AS centroid_sha256 FROM final GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       centroid_sha256
FROM assigned JOIN digests USING (cluster)

from shortfall.cli import main

main()

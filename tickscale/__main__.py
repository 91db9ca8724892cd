from tickscale.cli import main

main()

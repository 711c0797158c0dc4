from fleetfolio.cli import main

main()

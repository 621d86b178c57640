from arbolake.cli import main

main()

from nearlab.cli import main

main()

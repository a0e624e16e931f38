from formlake.cli import main

main()

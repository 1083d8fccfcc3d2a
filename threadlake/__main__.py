from threadlake.cli import main

main()

from somasift.cli import main

main()

from farehouse.cli import main

main()

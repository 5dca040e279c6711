from pulselake.cli import main

main()

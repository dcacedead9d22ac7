from quaywatch.cli import main

main()

from ratemill.cli import main

main()

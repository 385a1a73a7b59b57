from quayside.llm.cli import main

main()

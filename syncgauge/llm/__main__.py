"""Entry point for running the corpus jobs with `python -m syncgauge.llm` or `spark-submit`."""

from syncgauge.llm.cli import main

if __name__ == "__main__":
    main()

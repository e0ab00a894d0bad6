"""Entry point for running the jobs with `python -m strata.llm` or spark-submit."""

from strata.llm.cli import main

if __name__ == "__main__":
    main()

"""Run the text jobs with `python -m landloom.llm`, or by passing this file to spark-submit."""

from landloom.llm.cli import main

if __name__ == "__main__":
    main()

"""`python -m tillscope.llm JOB DATA_DIR` runs one of the corpus jobs."""

from tillscope.cli import main

if __name__ == "__main__":
    main(areas=["llm"])

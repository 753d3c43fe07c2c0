"""Command-line entry point for the corpus reports: ``python -m gridtide.llm REPORT DATA_DIR``."""

from gridtide.cli import main
from gridtide.llm.queries import get_all_reports

if __name__ == "__main__":
    main(jobs=get_all_reports())

"""Entry point for ``python -m caseledger`` and for ``spark-submit``."""

from caseledger.cli import main

if __name__ == "__main__":
    main()

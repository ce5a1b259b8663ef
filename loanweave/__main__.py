"""Entry point for `python -m loanweave` and for spark-submit."""

from loanweave.cli import main

if __name__ == "__main__":
    main()

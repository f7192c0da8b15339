"""Entry point for `python -m lockstep` and for spark-submit."""

from lockstep.cli import main

if __name__ == "__main__":
    main()

"""Run a job with `python -m marketlens`, or pass this file to spark-submit."""

from marketlens.cli import main

if __name__ == "__main__":
    main()

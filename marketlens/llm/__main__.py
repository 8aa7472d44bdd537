"""Command-line entry point: `python -m marketlens.llm JOB ...`"""

from marketlens import llm
from marketlens.cli import main

if __name__ == "__main__":
    main(package=llm)

"""Entry point for the corpus commands: ``python -m staywise.llm``."""

from staywise.cli import main

if __name__ == "__main__":
    main(packages=["llm"])

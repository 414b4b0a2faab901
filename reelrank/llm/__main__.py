"""Entry point for ``python -m reelrank.llm`` and spark-submit."""

from reelrank.cli import main
from reelrank.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

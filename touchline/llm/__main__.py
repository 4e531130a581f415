"""Run a text job from the command line: ``python -m touchline.llm JOB --input DIR``."""

from touchline.__main__ import main
from touchline.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

"""Run a corpus job from the command line: `python -m tillroll.llm <job> <source> [--output folder]`."""

from tillroll.cli import find_jobs_in_modules, main
from tillroll.llm import queries

main(jobs=find_jobs_in_modules(queries))

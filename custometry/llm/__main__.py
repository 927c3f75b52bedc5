"""Prepare a text corpus for language-model training, one operator at a time."""

from custometry.cli import get_module_jobs, main
from custometry.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries), program="custometry.llm", purpose=__doc__)

"""Run a corpus job from the command line: ``python -m tallyfold.llm --help``."""

from tallyfold.cli import main
from tallyfold.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.quality_verdicts,
    jobs.document_quality,
    jobs.page_quality,
    jobs.toxicity_scores,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.source_mix,
    jobs.piece_ids,
    jobs.packed_tokens,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})

"""CLI entry point for the text operators, run via ``python -m viewtrail.llm`` or spark-submit."""

from collections.abc import Callable, Sequence

from viewtrail import cli
from viewtrail.llm import jobs

JOBS: dict[str, Callable] = {
    "extract": jobs.run_extraction,
    "build-ledger": jobs.run_ledger_build,
    "apply-policy": jobs.run_policy,
    "train-toxicity": jobs.run_toxicity_training,
    "score-toxicity": jobs.run_toxicity_scoring,
    "scan-licenses": jobs.run_license_scan,
    "sanitize": jobs.run_sanitizing,
    "fingerprint": jobs.run_fingerprinting,
    "join": jobs.run_similarity_join,
    "deduplicate": jobs.run_deduplication,
    "mix": jobs.run_mixing,
    "encode": jobs.run_encoding,
    "decode": jobs.run_decoding,
    "format-chats": jobs.run_chat_formatting,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    cli.main(argv, JOBS, "viewtrail.llm")


if __name__ == "__main__":
    main()

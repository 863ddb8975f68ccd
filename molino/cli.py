"""Command line for the five everyday jobs.

    python -m molino line-count  TEXT_PATH
    python -m molino word-count  TEXT_PATH --output-root DIR [--top 20] [--charset ascii|unicode]
                                 [--stop-words FILE]
    python -m molino top-words   COUNTS_TABLE [--top 20]
    python -m molino classify    TABLE --output-dir DIR [--preview 10] [--num-bins 0] [--seed 42]
    python -m molino read-model  MODEL_PATH [--places 6]

Paths may be anything Spark reads (local, HDFS, object stores) and text and
model paths may be globs.  Run it with ``spark-submit`` on a cluster or with
``python -m`` for a local session.  Errors propagate: a failed job exits
non-zero.  Only bounded results reach the driver: one count, a top-k list, a
preview of a few scored rows, the weights of the models asked for.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from molino.operators.tokens import DEFAULT_STOP_WORDS


def _session(name: str, master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName(f"molino-{name}")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _stop_words(path: str | None) -> Sequence[str]:
    if path is None:
        return DEFAULT_STOP_WORDS
    with open(path, encoding="utf-8") as fh:
        return [w.strip() for w in fh if w.strip()]


def _print_top(rows, out) -> None:
    for row in rows:
        print(f"{row['rank']:>4}  {row['word']:<24} {row['count']}", file=out)


def line_count(spark: SparkSession, args, out) -> None:
    from molino.sources.text_files import count_text_lines

    n = count_text_lines(spark, args.path).first()["n_lines"]
    print(f"lines: {n}", file=out)


def word_count(spark: SparkSession, args, out) -> None:
    from molino.plans.text.jobs import top_words_report, word_frequency_files
    from molino.sources.sinks import counts_table_path

    written = word_frequency_files(
        spark, args.path, args.output_root, charset=args.charset, stop_words=_stop_words(args.stop_words)
    )
    print(f"counts table: {counts_table_path(args.output_root, args.path)}", file=out)
    _print_top(top_words_report(written, args.top).collect(), out)


def top_words(spark: SparkSession, args, out) -> None:
    from molino.plans.text.jobs import top_words_report

    _print_top(top_words_report(spark.read.parquet(args.path), args.top).collect(), out)


def classify(spark: SparkSession, args, out) -> None:
    from molino.plans.customers.jobs import classify_table

    run = classify_table(
        spark.read.parquet(args.path), args.output_dir, preview_rows=args.preview, num_bins=args.num_bins, seed=args.seed
    )
    print(f"train rows: {run.n_train}  test rows: {run.n_test}", file=out)
    for row in run.preview:
        print("  " + "  ".join(f"{k}={v}" for k, v in row.items()), file=out)
    print("auc: n/a (one class in the test rows)" if run.auc is None else f"auc: {run.auc * 100:.2f}%", file=out)
    print(f"intercept: {run.intercept:.6f}", file=out)
    for name, w in zip(("edad", "saldo"), run.weights):
        print(f"weight {name}: {w:.6f}", file=out)
    print(f"model saved to {run.model_path}", file=out)


def read_model(spark: SparkSession, args, out) -> None:
    from molino.operators.models import require_columns
    from molino.plans.models.queries import model_report
    from molino.sources.model_folders import read_model_folders

    models = read_model_folders(spark, args.path)
    print("data columns: " + ", ".join(require_columns(models)), file=out)
    report = model_report(models, args.places).orderBy("model_path", "saved_at", "class_index", "position")
    current = None
    for row in report.toLocalIterator():
        key = (row["model_path"], row["saved_at"], row["class_index"])
        if key != current:
            current = key
            print(f"{row['model_path']}  saved {row['saved_at']}  class {row['class_index']}", file=out)
            print(f"  intercept: {row['intercept']:.{args.places}f}", file=out)
        print(f"  weight {row['position']}: {row['weight']:.{args.places}f}", file=out)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="molino", description="Word frequencies and a purchase classifier on Spark.")
    p.add_argument("--master", help="Spark master URL (default: whatever spark-submit or the environment sets)")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("line-count", help="count the lines of text file(s)")
    s.add_argument("path")
    s.set_defaults(run=line_count)

    s = sub.add_parser("word-count", help="write <stem>_counts for text file(s) and show the top words")
    s.add_argument("path")
    s.add_argument("--output-root", required=True)
    s.add_argument("--top", type=int, default=20)
    s.add_argument("--charset", choices=("ascii", "unicode"), default="ascii")
    s.add_argument("--stop-words", help="file with one stop word per line (default: the Spanish list)")
    s.set_defaults(run=word_count)

    s = sub.add_parser("top-words", help="the most frequent words of a stored counts table")
    s.add_argument("path")
    s.add_argument("--top", type=int, default=20)
    s.set_defaults(run=top_words)

    s = sub.add_parser("classify", help="train, evaluate and save the purchase classifier")
    s.add_argument("path")
    s.add_argument("--output-dir", required=True)
    s.add_argument("--preview", type=int, default=10)
    s.add_argument("--num-bins", type=int, default=0, help="0 for the exact AUC")
    s.add_argument("--seed", type=int, default=42)
    s.set_defaults(run=classify)

    s = sub.add_parser("read-model", help="columns, weights and intercepts of saved model folder(s)")
    s.add_argument("path")
    s.add_argument("--places", type=int, default=6)
    s.set_defaults(run=read_model)
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None, out=None) -> int:
    """Run one command; returns the exit status.  Exceptions propagate."""
    args = parser().parse_args(argv)
    out = out or sys.stdout
    session = spark or _session(args.command, args.master)
    args.run(session, args, out)
    return 0

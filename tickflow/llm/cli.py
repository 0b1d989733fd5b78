"""Apply one corpus operator to a Parquet table. Locations are paths or URIs that Spark can reach."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm import warc
from tickflow.llm.decontamination import drop_contaminated, remove_overlap
from tickflow.llm.language_model import fit_language_model
from tickflow.llm.mixing import mix
from tickflow.llm.quality import assess_quality, fit_quality_model
from tickflow.llm.repeats import remove_repeats
from tickflow.llm.secret_scans import BlobLedger
from tickflow.llm.sharding import assign_shards, link_exact_duplicates, stored_size
from tickflow.llm.similarity import cluster_near_duplicates
from tickflow.llm.token_store import Layout, TokenStore
from tickflow.llm.web_archive import WebArchive
from tickflow.session import build_session


def _tokenize(spark: SparkSession, args: Namespace) -> None:
    """Write the documents' token ids to a new token store."""
    documents = spark.read.parquet(args.input)
    TokenStore(spark, args.output).write(
        documents, args.tokenizer, args.end_id, Layout(args.encoding)
    )


def _shard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a shard and a slot, keeping together the documents that links join or, without links, equal texts."""
    documents = spark.read.parquet(args.input)
    links = (
        spark.read.parquet(args.links)
        if args.links
        else link_exact_duplicates(documents)
    )
    return assign_shards(documents, links, stored_size("text"), args.shards)


def _archive_pages(spark: SparkSession, args: Namespace) -> None:
    """Add pages to a web archive."""
    WebArchive(spark, args.output).add_pages(spark.read.parquet(args.input))


def _import_warc(spark: SparkSession, args: Namespace) -> None:
    """Add the records of WARC files to a web archive."""
    WebArchive(spark, args.output).add_records(warc.read_files(spark, args.input))


def _export_warc(spark: SparkSession, args: Namespace) -> None:
    """Write the original records of a web archive as WARC files."""
    warc.write_files(
        WebArchive(spark, args.input).records(), args.output, args.compression
    )


def _quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add statistics and a verdict, with trees learnt from the labels."""
    documents = spark.read.parquet(args.input)
    return assess_quality(
        documents,
        fit_quality_model(documents, spark.read.parquet(args.labels)),
        args.min_score,
    )


def _secrets(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each row's findings, scanning only what the ledger has not seen."""
    identity = args.identity.split(",")
    found = BlobLedger(spark, args.ledger).with_findings(
        spark.read.parquet(args.input), identity
    )
    return found.select(*identity, "findings")


def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring the sources to the weights of a table of source and weight."""
    return mix(
        spark.read.parquet(args.input),
        spark.read.parquet(args.weights),
        args.volume,
        args.epochs,
        args.seed,
    )


def _repeats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the spans that earlier documents hold already, and the bytes that remain."""
    return remove_repeats(spark.read.parquet(args.input), args.min_bytes)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the documents with a suffix tree learnt from the training documents."""
    return fit_language_model(spark.read.parquet(args.training)).score(
        spark.read.parquet(args.input)
    )


def _similar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give each document its class of near copies and its number of links."""
    return cluster_near_duplicates(
        spark.read.parquet(args.input), args.width, args.threshold, count_links=True
    )


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop the documents that hold benchmark text, or cut it out of them."""
    clean = remove_overlap if args.cut else drop_contaminated
    return clean(
        spark.read.parquet(args.input), spark.read.parquet(args.benchmark), args.width
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickflow.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *locations: str, **defaults) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for name in ("input", "output", *locations):
            added.add_argument(f"--{name}", required=True, metavar="LOCATION")
        for name, value in defaults.items():
            added.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"default: {value}",
            )
        return added

    command(_tokenize, "tokenizer", end_id=0, encoding="dictionary")
    command(_shard, shards=8).add_argument(
        "--links", metavar="LOCATION", help="table of doc_id and other_id"
    )
    command(_archive_pages)
    command(_import_warc)
    command(_export_warc, compression="gzip")
    command(_quality, "labels", min_score=0.5)
    command(_secrets, "ledger", identity="doc_id")
    command(_mix, "weights", volume=1.5, epochs=2, seed=0)
    command(_repeats, min_bytes=50)
    command(_score, "training")
    command(_similar, width=5, threshold=0.8)
    command(_decontaminate, "benchmark", width=10).add_argument(
        "--cut", action="store_true"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command line. A command that gives a table writes it to a new Parquet folder."""
    args = _build_parser().parse_args(arguments)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.write.parquet(args.output)

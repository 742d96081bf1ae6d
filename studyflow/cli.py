"""The batch jobs as commands, for ``spark-submit`` or ``python -m studyflow``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from studyflow.jobs import erasure, lab, live, refresh, staging, summaries, transform
from studyflow.plans.lab_rules import DEFAULT_STUDY
from studyflow.plans.warehouse import Warehouse
from studyflow.session import build_session
from studyflow.sinks.target import Target
from studyflow.sources import http
from studyflow.sources.feeds import ParquetFeeds


def parse_arguments(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="studyflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, loads_data: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("target", help="the catalog database to publish to")
        subparser.add_argument(
            "--location", help="where to create the database, if it is new"
        )
        if loads_data:
            subparser.add_argument(
                "--strict", action="store_true", help="fail on any bad input"
            )
        return subparser

    refresh_parser = add_command("refresh", "stage, transform and purge in one run")
    refresh_parser.add_argument(
        "--run-id", help="names the run; give it again to finish a stopped one"
    )
    stage_parser = add_command("stage", "stage the identity crosswalk and the forms")
    stage_parser.add_argument(
        "--only", nargs=1, choices=staging.FEEDS, default=staging.FEEDS
    )
    lab_parser = add_command(
        "stage-lab", "stage one study's groups, visits and aliquots"
    )
    lab_parser.add_argument("--study", default=DEFAULT_STUDY)
    studies_parser = add_command(
        "stage-studies", "stage the lab extracts of every study"
    )
    studies_parser.add_argument(
        "--study", help="refresh this study and leave the others"
    )
    erase_parser = add_command(
        "erase", "erase the subjects who withdrew their consent", loads_data=False
    )
    erase_parser.add_argument(
        "--requests", required=True, help="a text file with one record id per line"
    )
    for feed_parser in (
        refresh_parser,
        stage_parser,
        lab_parser,
        studies_parser,
        erase_parser,
    ):
        feed_parser.add_argument(
            "--feeds", required=True, help="the folder of landed Parquet tables"
        )
    live_parser = add_command(
        "live-refresh", "fetch from the portal and the form service, then refresh"
    )
    live_parser.add_argument("--portal", required=True, help="the portal's base URL")
    live_parser.add_argument("--protocols", required=True, nargs="+", type=int)
    live_parser.add_argument("--forms", required=True, help="the form service's URL")
    live_parser.add_argument(
        "--tokens",
        required=True,
        help='a JSON file: {"portal": ..., "projects": {name: ...}}',
    )
    add_command("transform", "publish the clinical tables from the staged ones")
    add_command("purge", "remove every identifying crosswalk", loads_data=False)
    return parser.parse_args(arguments)


def run(spark: SparkSession, options: argparse.Namespace) -> Target:
    """Run the selected command and return its target."""
    target = Target(spark, options.target, options.location)
    feeds = ParquetFeeds(spark, options.feeds) if "feeds" in options else {}
    match options.command:
        case "refresh":
            refresh.full_refresh(target, feeds, options.run_id, options.strict)
        case "live-refresh":
            live.live_refresh(
                target, *_create_live_sources(spark, options), options.strict
            )
        case "stage":
            staging.stage_all(target, feeds, options.only, options.strict)
        case "stage-lab":
            lab.stage_lab(target, feeds, options.study, strict=options.strict)
        case "stage-studies" if options.study:
            lab.refresh_study(target, feeds, options.study, options.strict)
        case "stage-studies":
            lab.stage_all_studies(target, feeds, options.strict)
        case "transform":
            transform.transform_all(target, options.strict)
        case "erase":
            requests_df = (
                spark.read.text(options.requests)
                .toDF("study_id")
                .filter("study_id != ''")
            )
            erasure.erase_subjects(
                target, requests_df, Warehouse(feeds).staged_link(repeats=False)
            )
        case "purge":
            refresh.purge_identities(target)
    return target


def _create_live_sources(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[live.LivePortal, live.LiveForms]:
    """Create the live portal and form sources.

    Tokens are read from a file because CLI arguments appear in process lists and Spark logs.
    """
    tokens = json.loads(Path(options.tokens).read_text("utf-8"))
    protocols_df = spark.createDataFrame(
        [(n,) for n in options.protocols], "protocol_id bigint"
    )
    data_dictionary = http.fetch_dictionary(spark, options.forms, tokens["projects"])
    return (
        live.LivePortal(
            protocols_df, http.portal_client(options.portal), tokens["portal"]
        ),
        live.LiveForms(
            tokens["projects"], data_dictionary, http.form_client(options.forms)
        ),
    )


def main() -> None:
    options = parse_arguments()
    logging.basicConfig()
    logging.getLogger("studyflow").setLevel(logging.INFO)
    with build_session() as spark:
        target = run(spark, options)
        if stored_tables := target.read_together(target.tables()):
            summaries.row_counts(stored_tables).orderBy("table_name").show(
                len(stored_tables), truncate=False
            )

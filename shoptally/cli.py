"""The command line: run a job over an archive, or deploy one against a Kafka cluster."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptally import catalog
from shoptally.live import HISTORY_JOBS, PUBLISHING_JOBS, STORING_JOBS, TABLELESS_JOBS
from shoptally.plans.publishing import TOPIC_PARTITIONS, publish
from shoptally.schemas import INPUT_TOPICS, RESULTS_TOPIC
from shoptally.session import session_builder
from shoptally.sinks.topics import KafkaTopic, folder_topic
from shoptally.sources import archive
from shoptally.sources.kafka import (
    MAX_MESSAGES_PER_BATCH,
    MAX_OUT_OF_ORDER_SECONDS,
    KafkaSource,
)
from shoptally.storage import Folder, create_work_folder
from shoptally.streaming.catch_up import CatchUpSettings, catch_up
from shoptally.streaming.round_trip import compare_delivery


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shoptally").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("shoptally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    commands.add_parser(
        "list", help="name the jobs that run over an archive"
    ).set_defaults(command=_list_jobs)

    run_parser = commands.add_parser("run", help="run one job over an archive")
    run_parser.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the archive's folder")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)

    connector_parser = argparse.ArgumentParser(add_help=False)
    connector_parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of Spark's connector, such as kafka.security.protocol=SSL; may be repeated",
    )
    broker_parser = argparse.ArgumentParser(add_help=False, parents=[connector_parser])
    broker_parser.add_argument("--brokers", required=True, help="bootstrap servers")

    catch_up_parser = commands.add_parser(
        "catch-up",
        parents=[connector_parser],
        help="work off archived topics in bounded batches",
    )
    catch_up_parser.add_argument("--data", required=True, help="the archive's folder")
    catch_up_parser.add_argument(
        "--folder",
        required=True,
        help="a new folder for the totals, their updates and the log",
    )
    catch_up_parser.add_argument("--job-name", default=CatchUpSettings.job_name)
    catch_up_parser.add_argument("--group-prefix", default=CatchUpSettings.group_prefix)
    catch_up_parser.add_argument(
        "--parallelism", type=int, help="tasks that parse a batch"
    )
    catch_up_parser.add_argument(
        "--batch-bound", type=int, help="most messages per partition and batch"
    )
    catch_up_parser.set_defaults(command=_run_catch_up)

    live_parser = commands.add_parser(
        "live", parents=[broker_parser], help="run one streaming job against Kafka"
    )
    live_parser.add_argument(
        "job", choices=[*PUBLISHING_JOBS, *STORING_JOBS, *HISTORY_JOBS]
    )
    live_parser.add_argument(
        "--folder", required=True, help="where the job keeps its state and tables"
    )
    live_parser.add_argument(
        "--data", help=f"the archive's folder, for {', '.join(HISTORY_JOBS)}"
    )
    live_parser.add_argument(
        "--group-prefix", help="how the consumer groups begin; by default shoptally-JOB"
    )
    live_parser.add_argument(
        "--parallelism",
        type=int,
        help="tasks per stage; saved state keeps its first number",
    )
    live_parser.add_argument(
        "--batch-messages",
        type=int,
        default=MAX_MESSAGES_PER_BATCH,
        help="most per topic and batch",
    )
    live_parser.add_argument(
        "--disorder-seconds",
        type=int,
        default=MAX_OUT_OF_ORDER_SECONDS,
        help="allowed partition lag",
    )
    live_parser.add_argument(
        "--trigger-seconds",
        type=int,
        help="least time between micro-batches; 60 for jobs that write tables",
    )
    live_parser.add_argument(
        "--until-caught-up", action="store_true", help="stop at the topics' present end"
    )
    live_parser.set_defaults(command=_run_live_job)

    publish_parser = commands.add_parser(
        "publish", parents=[broker_parser], help="send an archive's history to Kafka"
    )
    publish_parser.add_argument("--data", required=True, help="the archive's folder")
    publish_parser.add_argument(
        "--partitions",
        type=int,
        default=TOPIC_PARTITIONS,
        help="partitions of each topic",
    )
    publish_parser.add_argument(
        "--verify",
        action="store_true",
        help="read the topics back; they must have been empty",
    )
    publish_parser.set_defaults(command=_publish)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _get_spark_session(job_name: str) -> SparkSession:
    return (
        SparkSession.getActiveSession()
        or session_builder(f"shoptally {job_name}").getOrCreate()
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in catalog.jobs().items():
        print(f"{name:32}{job.__doc__}")


def _run_job(options: argparse.Namespace) -> None:
    result = catalog.jobs()[options.job](_get_spark_session(options.job), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=80)


def _run_live_job(options: argparse.Namespace) -> None:
    if options.job in HISTORY_JOBS and not options.data:
        raise SystemExit(f"{options.job} starts from the history and needs --data")
    spark = _get_spark_session(options.job)
    connector_options = dict(options.option)
    if options.parallelism:
        spark.conf.set("spark.sql.shuffle.partitions", options.parallelism)
    source = KafkaSource(
        spark,
        options.brokers,
        group_prefix=options.group_prefix or f"shoptally-{options.job}",
        disorder_seconds=options.disorder_seconds,
        trigger_seconds=options.trigger_seconds
        or (1 if options.job in TABLELESS_JOBS else 60),
        stop_when_caught_up=options.until_caught_up,
        batch_messages=options.batch_messages,
        options=(
            {"minPartitions": str(options.parallelism)} if options.parallelism else {}
        )
        | connector_options,
    )
    folder = Folder(spark, options.folder)
    if options.job in PUBLISHING_JOBS:
        PUBLISHING_JOBS[options.job](
            source,
            folder,
            KafkaTopic(options.brokers, RESULTS_TOPIC, connector_options),
        )
    elif options.job in HISTORY_JOBS:
        HISTORY_JOBS[options.job](
            source, folder, *archive.read_history_tables(spark, options.data)
        )
    else:
        STORING_JOBS[options.job](source, folder)


def _run_catch_up(options: argparse.Namespace) -> None:
    spark = _get_spark_session(options.job_name)
    folder = Folder(spark, options.folder)
    backlog = archive.messages(spark, options.data, *INPUT_TOPICS)
    settings = CatchUpSettings(
        options.job_name,
        options.group_prefix,
        options.parallelism,
        options.batch_bound,
        dict(options.option),
    )
    catch_up(backlog, folder, folder_topic(folder / RESULTS_TOPIC), settings)


def _publish(options: argparse.Namespace) -> None:
    spark = _get_spark_session("publish")
    history_tables = archive.read_history_tables(spark, options.data)
    topics = {
        name: KafkaTopic(options.brokers, name, dict(options.option))
        for name in INPUT_TOPICS
    }
    publish(*history_tables, topics, options.data, options.partitions)
    if options.verify:
        source = KafkaSource(
            spark,
            options.brokers,
            "shoptally-verify",
            stop_when_caught_up=True,
            options=dict(options.option),
        )
        mismatches = compare_delivery(
            *history_tables, source, create_work_folder(spark, "verify")
        ).filter("NOT intact")
        if not mismatches.isEmpty():
            mismatches.show(truncate=80)
            raise SystemExit("the topics do not hold what was published")

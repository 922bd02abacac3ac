"""Ingest, clean, check and analyse daily bars and option chains on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.calendar import DEFAULT_EXCHANGE, TradingCalendar
from quotewright.functions.holidays import nyse_calendar
from quotewright.jobs import clean, ingest, report
from quotewright.jobs.daily import DailyRun
from quotewright.operators.profiles import PROFILES, QualityProfile
from quotewright.operators.sessions import Selection, filter_symbol
from quotewright.plans.catalog import all_queries
from quotewright.plans.market import PUBLISHED_LAKE_SETTING, MarketData
from quotewright.runtime import session_builder
from quotewright.sources import files, inputs
from quotewright.sources.lake import SNAPSHOT_BUCKETS, SYMBOL_BUCKETS, Lake
from quotewright.sources.paths import path_exists
from quotewright.streaming import bars, checks, parity, quotes, zones

log = logging.getLogger(__name__)

# Stream name -> (input tables, start function). The first group requires the trading calendar.
_SESSION_STREAMS = {
    "ingest-options": (["vendor_chains"], zones.start_option_ingestion),
    "return-alerts": (["raw_bars"], bars.start_return_alerts),
    "ewma-volatility": (["raw_bars"], bars.start_ewma_volatility),
    "snapshot-checks": (["raw_options", "raw_bars"], checks.start_snapshot_checks),
}
_STREAMS = {
    **_SESSION_STREAMS,
    "clean-options": (["raw_options"], zones.start_option_cleaning),
    "latest-quotes": (["raw_options"], quotes.start_latest_quotes),
    "quote-quality": (["raw_options"], quotes.start_quote_quality),
    "parity-alerts": (["raw_options"], parity.start_parity_alerts),
}

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_ARG = {"action": "store_true"}
_OPTIONS = {
    "--data": {"metavar": "DIR", "help": "the folder of input tables"},
    "--lake": {"metavar": "ROOT", "help": "the folder that the jobs publish to"},
    "--symbol-buckets": {
        "type": int,
        "default": SYMBOL_BUCKETS,
        "help": "folders per table by symbol; fixed",
    },
    "--snapshot-buckets": {
        "type": int,
        "default": SNAPSHOT_BUCKETS,
        "help": "folders per day of snapshots; fixed",
    },
    "--exchange": {"default": DEFAULT_EXCHANGE, "help": "whose calendar to follow"},
    "--symbol": {"help": "one symbol instead of all"},
    "--date": {**_DATE_ARG, "help": "one date, even if the exchange was closed"},
    "--today": {
        **_DATE_ARG,
        "nargs": "?",
        "const": date.today(),
        "help": "today or the given day, if it is a session",
    },
    "--start": {**_DATE_ARG, "help": "the first day of a range of sessions"},
    "--end": {**_DATE_ARG, "help": "the last day of that range"},
    "--cutoff": {**_DATE_ARG, "help": "the last day that a model may learn from"},
    "--raw": {
        "metavar": "PATH",
        "help": "a Parquet table to clean instead of the lake's raw zone",
    },
    "--strict": {
        **_FLAG_ARG,
        "help": "fail, and publish nothing, if any symbol is rejected",
    },
    "--profile": {
        "choices": list(PROFILES),
        "default": "default",
        "help": "a named set of the next four options",
    },
    "--max-daily-return": {
        "type": float,
        "help": "the size of move beyond which a return is extreme",
    },
    "--parity-tolerance": {
        "type": float,
        "help": "the distance from put-call parity beyond which a pair is flagged",
    },
    "--adj-close-tolerance": {
        "type": float,
        "help": "the difference from the close that counts as a mismatch",
    },
    "--keep-unknown-liquidity": {
        **_FLAG_ARG,
        "default": None,
        "help": "keep quotes of unknown volume and open interest",
    },
    "--resume": {
        **_FLAG_ARG,
        "help": "skip snapshots that are already published in full",
    },
    "--run-ts": {
        "type": datetime.fromisoformat,
        "help": "the run's time; repeat it to resume a daily run",
    },
    "--bars": {"metavar": "DIR", "help": "a folder with one file of bars per symbol"},
    "--options": {"metavar": "DIR", "help": "a folder with one file of quotes per day"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch for example every '5 minutes'",
    },
    "--out": {
        "metavar": "PATH",
        "help": "a new Parquet folder for the result, which is otherwise previewed",
    },
    "stream": {"choices": sorted(_STREAMS)},
    "query": {
        "metavar": "QUERY",
        "choices": sorted(all_queries()),
        "help": "a name that the list command shows",
    },
}
# Maps CLI options to the query parameters they set. Not every query accepts them.
_QUERY_PARAMETERS = {"start": "first", "end": "last", "cutoff": "cutoff"}
_LAKE_OPTIONS = ["--lake", "--symbol-buckets", "--snapshot-buckets"]
_JOB_OPTIONS = [*_LAKE_OPTIONS, "--data", "--exchange"]
_SELECTION_OPTIONS = ["--symbol", "--date", "--today", "--start", "--end"]
_LIQUIDITY_OPTIONS = ["--profile", "--keep-unknown-liquidity"]
_CHECK_OPTIONS = ["--max-daily-return", "--parity-tolerance"]
_COMMANDS = {
    "ingest-bars": [*_JOB_OPTIONS, "--symbol"],
    "ingest-options": [*_JOB_OPTIONS, *_SELECTION_OPTIONS],
    "merge-bar-history": _JOB_OPTIONS,
    "import-files": [*_LAKE_OPTIONS, "--bars", "--options", "--symbol"],
    "clean-bars": [
        *_JOB_OPTIONS,
        "--raw",
        "--symbol",
        "--start",
        "--end",
        "--strict",
        "--profile",
        "--adj-close-tolerance",
    ],
    "clean-options": [
        *_JOB_OPTIONS,
        "--raw",
        *_SELECTION_OPTIONS,
        "--resume",
        *_LIQUIDITY_OPTIONS,
    ],
    "merge-quotes": [*_LAKE_OPTIONS, "--raw", *_LIQUIDITY_OPTIONS],
    "clean-rates": _JOB_OPTIONS,
    "report": [
        *_JOB_OPTIONS,
        *_SELECTION_OPTIONS,
        "--run-ts",
        "--profile",
        *_CHECK_OPTIONS,
    ],
    "daily": [
        *_JOB_OPTIONS,
        *_SELECTION_OPTIONS,
        "--run-ts",
        *_LIQUIDITY_OPTIONS,
        *_CHECK_OPTIONS,
        "--adj-close-tolerance",
    ],
    "research": [*_LAKE_OPTIONS, "--data"],
    "audit": _LAKE_OPTIONS,
    "stream": ["stream", *_JOB_OPTIONS, "--every"],
    "query": ["query", "--data", "--lake", "--out", "--start", "--end", "--cutoff"],
    "list": [],
    "describe": ["query"],
}


class UsageError(Exception):
    """Raised when command-line options are missing, conflicting or unsupported."""


def _show_counts(title: str, df: DataFrame, column: str) -> None:
    print(f"{title}:")
    df.groupBy(column).count().sort(column).show(truncate=False)


class Commands:
    """CLI command handlers, one method per command. The Spark session is created lazily."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    def ingest_bars(self) -> None:
        """Ingest landed bar pulls into the raw bar zone."""
        ingest.ingest_bars(
            self._table("vendor_bars"), self._calendar, self._lake, self.args.symbol
        )
        _show_counts(
            "Failed pulls on record",
            filter_symbol(self._lake.failed_pulls.read(), self.args.symbol),
            "missing",
        )

    def ingest_options(self) -> None:
        """Ingest landed option chain responses into the raw option zone."""
        selection = self._selection()
        calendar = self._calendar
        lake = self._lake
        ingest.ingest_options(self._table("vendor_chains"), calendar, lake, selection)
        _show_counts(
            "Skipped responses on record",
            selection.select(lake.skipped_responses.read(), calendar),
            "reason",
        )

    def merge_bar_history(self) -> None:
        """Merge landed bar pulls into the bar history."""
        ingest.merge_bar_pulls(self._table("vendor_bars"), self._calendar, self._lake)

    def import_files(self) -> None:
        """Load an archive of one file per symbol or per day into the raw zones."""
        if not (self.args.bars or self.args.options):
            raise UsageError("give --bars, --options or both")
        if self.args.bars:
            ingest.import_rows(
                files.read_bar_files(self._spark, self.args.bars), self._lake.raw_bars
            )
        if self.args.options:
            snapshots_df = files.read_snapshot_files(
                self._spark, self.args.options, self.args.symbol
            )
            ingest.import_rows(snapshots_df, self._lake.raw_options)

    def clean_bars(self) -> None:
        """Validate raw bars and publish the complete histories."""
        args, lake = self.args, self._lake
        date_range = (
            (self._required("start"), self._required("end"))
            if args.start or args.end
            else None
        )
        if args.raw:
            raw_df = inputs.scan_bars(
                self._spark, args.raw, lake.file_verdicts["raw_bars"]
            )
        else:
            raw_df = lake.raw_bars.require()
        clean.clean_bars(
            raw_df,
            self._calendar,
            lake,
            args.symbol,
            args.strict,
            date_range,
            self._profile,
        )
        _show_counts(
            "Symbols",
            filter_symbol(self._lake.bar_verdicts.read(), self.args.symbol),
            "status",
        )

    def clean_options(self) -> None:
        """Publish clean snapshots and their cleaning summary, and quarantine rejected rows."""
        selection = self._selection(sessions_only=False)
        calendar = self._calendar
        lake = self._lake
        if self.args.raw:
            raw_df, manifests_df = self._raw_quotes(), None
        else:
            manifests_df = lake.raw_options.manifests.read()
            raw_df = lake.raw_options.table.read_partitions_of(
                selection.select(manifests_df, calendar)
            )
        job = clean.clean_options if selection.first is None else clean.backfill_options
        job(
            raw_df,
            lake.clean_bars.read(),
            calendar,
            lake,
            selection,
            self.args.resume,
            manifests_df,
            self._profile,
        )
        clean.quarantine_quotes(selection.select(raw_df, calendar), lake, self._profile)
        report.cleaning_summary(
            raw_df, calendar, lake, selection, manifests_df, self._profile
        )
        selection.select(lake.cleaning_summary.read(), calendar).groupBy("status").sum(
            "initial", "rows_out"
        ).show()

    def merge_quotes(self) -> None:
        """Merge the late or corrected quotes at --raw into the clean option zone."""
        updates_df, lake = self._raw_quotes(), self._lake
        clean.merge_quotes(
            updates_df,
            lake.clean_bars.read(),
            lake,
            log_changes=True,
            profile=self._profile,
        )

    def clean_rates(self) -> None:
        """Publish a short rate for every session."""
        clean.clean_rates(self._table("bill_rates"), self._calendar, self._lake)

    def report(self) -> None:
        """Write the sanity report on the clean zones."""
        selection = self._selection()
        report.sanity_report(
            self._lake, self._calendar, self._run_ts(), selection, self._profile
        )
        selection.select(report.read_sanity_overview(self._lake), self._calendar).show()

    def daily(self) -> None:
        """Run every stage from landed vendor data to the sanity report."""
        vendor_dfs = self._table("vendor_bars"), self._table("vendor_chains")
        DailyRun(
            *vendor_dfs,
            self._calendar,
            self._lake,
            self._run_ts(),
            self._selection(),
            self._profile,
        ).run().show()

    def research(self) -> None:
        """Rebuild the daily research table from the clean zones."""
        market = MarketData(self._spark, self._required("data"), published=self._lake)
        self._lake.daily_research.replace_all(market.research)

    def audit(self) -> int:
        """Reconcile every zone against its manifests and exit with status 1 on any mismatch."""
        lake, exit_code = self._lake, 0
        if not path_exists(self._spark, lake.root):
            raise FileNotFoundError(f"there is no lake at {lake.root}")
        for zone in lake.zones:
            mismatches_df = zone.audit()
            n_mismatches = mismatches_df.count()
            print(
                f"{zone.table.path}: {n_mismatches} units disagree with their manifests"
            )
            if n_mismatches:
                mismatches_df.show()
                exit_code = 1
        return exit_code

    def stream(self) -> None:
        """Run a streaming job over the files that land in an input table."""
        tables, start_stream = _STREAMS[self.args.stream]
        data_dir = self._required("data")
        file_verdicts = self._lake.file_verdicts
        stream_dfs = [
            inputs.stream_table(self._spark, data_dir, table, file_verdicts.get(table))
            for table in tables
        ]
        stream_kwargs = (
            {"calendar": self._calendar} if self.args.stream in _SESSION_STREAMS else {}
        )
        start_stream(
            *stream_dfs, lake=self._lake, every=self.args.every, **stream_kwargs
        ).awaitTermination()

    def query(self) -> None:
        """Run a built-in query. With --lake, read from that lake's published clean zones."""
        data_dir = self._required("data")
        query = all_queries()[self.args.query]
        query_kwargs = {}
        for option, parameter in _QUERY_PARAMETERS.items():
            if (value := getattr(self.args, option)) is not None:
                if parameter not in inspect.signature(query).parameters:
                    raise UsageError(f"{self.args.query} takes no --{option}")
                query_kwargs[parameter] = value
        if self.args.lake:
            self._spark.conf.set(PUBLISHED_LAKE_SETTING, self.args.lake)
        result_df = query(self._spark, data_dir, **query_kwargs)
        if self.args.out:
            result_df.write.parquet(self.args.out)
        else:
            result_df.show(truncate=False)

    def list(self) -> None:
        """List the built-in queries."""
        for name, query in sorted(all_queries().items()):
            print(f"{name:29} {query.__doc__.splitlines()[0]}")

    def describe(self) -> None:
        """Describe what a built-in query returns."""
        print(inspect.getdoc(all_queries()[self.args.query]))

    def _required(self, option: str) -> str:
        if getattr(self.args, option) is None:
            raise UsageError(f"this command needs --{option}")
        return getattr(self.args, option)

    @cached_property
    def _spark(self) -> SparkSession:
        return session_builder().getOrCreate()

    @cached_property
    def _lake(self) -> Lake:
        root = self._required("lake")
        return Lake(
            self._spark, root, self.args.symbol_buckets, self.args.snapshot_buckets
        )

    @cached_property
    def _calendar(self) -> TradingCalendar:
        exchange = self.args.exchange
        if self.args.data and path_exists(
            self._spark, inputs.table_path(self.args.data, "exchange_closures")
        ):
            calendar = TradingCalendar.from_table(
                self._table("exchange_closures"), exchange
            )
            if calendar.closures:
                return calendar
        if exchange != DEFAULT_EXCHANGE:
            raise UsageError(
                f"no exchange_closures table under --data lists {exchange}"
            )
        return nyse_calendar()

    @cached_property
    def _profile(self) -> QualityProfile:
        cli_values = {
            field.name: getattr(self.args, field.name, None)
            for field in fields(QualityProfile)
        }
        overrides = {
            name: value for name, value in cli_values.items() if value is not None
        }
        return replace(PROFILES[self.args.profile], **overrides)

    def _raw_quotes(self) -> DataFrame:
        return inputs.scan_option_snapshots(
            self._spark, self._required("raw"), self._lake.file_verdicts["raw_options"]
        )

    def _table(self, name: str) -> DataFrame:
        data_dir = self._required("data")
        return inputs.read_table(self._spark, data_dir, name)

    def _run_ts(self) -> datetime:
        run_ts = self.args.run_ts or datetime.now(UTC).replace(tzinfo=None)
        log.info("--run-ts %s", run_ts.isoformat())
        return run_ts

    def _selection(self, sessions_only: bool = True) -> Selection:
        args = self.args
        if (
            sum(
                choice is not None
                for choice in (args.date, args.today, args.start or args.end)
            )
            > 1
        ):
            raise UsageError("give only one of --date, --today and --start with --end")
        if args.date:
            return Selection.on(args.date, args.symbol)
        if args.today:
            return Selection.today(args.today, args.symbol)
        if args.start or args.end:
            return Selection.between(args.start, args.end, args.symbol)
        return Selection(args.symbol, sessions_only=sessions_only)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="quotewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, options in _COMMANDS.items():
        method = getattr(Commands, name.replace("-", "_"))
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(run=method, usage_error=subparser.error)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.run(Commands(args)) or 0
    except UsageError as error:
        return args.usage_error(str(error))
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1

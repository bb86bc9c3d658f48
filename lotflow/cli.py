"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from lotflow import schemas
from lotflow.clock import PRICE_TTL_MONTHS, run_tag
from lotflow.functions.listings import SEARCH_URL
from lotflow.functions.notice_urls import SITE_ROOT
from lotflow.models import valuation
from lotflow.notices.links import new_urls
from lotflow.plans import (
    daily,
    database_sync,
    decode,
    export,
    ingest,
    maintenance,
    prices,
    reading,
    target_table,
)
from lotflow.plans.run_log import RunLog
from lotflow.ready_made import get_all_queries
from lotflow.session import build_session
from lotflow.sources.database import Database
from lotflow.sources.inputs import InputTables
from lotflow.sources.pdf import read_plain_pdf
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming import lots as lot_streams
from lotflow.streaming import notices as notice_streams
from lotflow.streaming import prices as price_streams
from lotflow.vehicles.variables import with_variables

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], DataFrame | None]


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("expected a whole number above zero")
    return int(text)


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in schemas.TABLE_SCHEMAS or not path:
        valid_names = ", ".join(schemas.TABLE_SCHEMAS)
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of {valid_names}"
        )
    return name, path


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (parsed.astimezone(UTC) if parsed.tzinfo else parsed).replace(
        tzinfo=None, microsecond=0
    )


_ARGUMENTS = {
    "--inputs": dict(
        required=True, help="folder that holds the input tables as NAME.parquet"
    ),
    "--state": dict(required=True, help="folder in which the jobs keep their tables"),
    "--table": dict(
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="another location for one input table; may be repeated",
    ),
    "--run-time": dict(
        type=_parse_utc_time, default="now", help="ISO time in UTC; repeat it to resume"
    ),
    "--partitions": dict(
        type=_parse_positive_int, help="parts of keyed state tables; by default by size"
    ),
    "--output": dict(
        help="new folder for the result as Parquet; by default its start is shown"
    ),
    "--export": dict(required=True, help="folder in which the catalogue is published"),
    "--lots-per-page": dict(
        type=_parse_positive_int, help="continue longer auctions in further documents"
    ),
    "--site-root": dict(
        default=SITE_ROOT, help="what the index pages' links are relative to"
    ),
    "--search-url": dict(
        default=SEARCH_URL, help="with make, model, year as %%1$s, %%2$s, %%3$s"
    ),
    "--add-columns": dict(
        action="store_true", help="give each new decoder variable a column"
    ),
    "--max-columns": dict(
        type=_parse_positive_int, help="stop rather than have more attribute columns"
    ),
    "--keep-variables": dict(
        action="store_true", help="keep all new variables in one column"
    ),
    "--target": dict(
        required=True, help="Parquet table with `vin` and columns named by variables"
    ),
    "--name-limit": dict(
        type=_parse_positive_int,
        default=target_table.MAX_NAME_LENGTH,
        help="length at which column names are cut",
    ),
    "--arrays": dict(
        action="store_true", help="each file is one JSON array, not JSON Lines"
    ),
    "--read-pdfs": dict(
        action="store_true", help="first read the downloads that nobody has read"
    ),
    "--unruled-tables": dict(
        action="store_true", help="also read tables that have no rules"
    ),
    "--months": dict(
        type=_parse_positive_int, default=PRICE_TTL_MONTHS, help="age of a stale price"
    ),
    "--interval": dict(
        help="keep running, with a batch every such period, like '1 minute'"
    ),
    "--decode": dict(
        action="store_true", help="decode the VINs of arriving lots first"
    ),
    "--model": dict(required=True, help="folder of the valuation model"),
    "--connection": dict(
        required=True, help="TOML file with `url` and other JDBC properties"
    ),
    "--database-table": dict(help="the table's name in the database, if it differs"),
    "--split-on": dict(help="number, date or text column by which to read in parallel"),
    "--whole": dict(
        action="store_true", help="send all rows, not just those of the run time"
    ),
    "folder": dict(help="folder of files to read"),
    "source": dict(help="Parquet table that was filled from this state folder"),
    "old": dict(help="folder of the earlier edition's array files"),
    "new": dict(help="folder of the later edition's array files"),
    "variables": dict(
        nargs="+", metavar="VARIABLE", help="a name as the decoder spells it"
    ),
    "state_table": dict(
        choices=list(schemas.STATE_SCHEMAS), metavar="TABLE", help="one of %(choices)s"
    ),
    "query": dict(
        choices=list(get_all_queries()), metavar="QUERY", help="one of %(choices)s"
    ),
}
_SHARED_ARGUMENTS = ("--inputs", "--state", "--table", "--run-time", "--partitions")
_DECODE_ARGUMENTS = ("--add-columns", "--max-columns", "--keep-variables")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand, using its docstring as the help text."""

    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, arg_names
        return handler

    return decorator


@_register_command(
    "daily",
    "--export",
    "--read-pdfs",
    "--lots-per-page",
    "--site-root",
    "--search-url",
    "--output",
)
def _run_daily(warehouse: Warehouse, options: Options) -> DataFrame:
    """Ingest, decode, export and refresh prices, then report on the upcoming auctions."""
    return daily.daily_run(
        warehouse,
        options.export,
        options.run_time,
        options.lots_per_page,
        options.site_root,
        options.search_url,
        read_plain_pdf if options.read_pdfs else None,
    )


@_register_command("due-notices", "--site-root", "--output")
def _list_pending_notices(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the notices to download before the next ingest."""
    return new_urls(
        warehouse.read("index_pages"), warehouse.read("ledger"), options.site_root
    )


@_register_command("due-searches", "--months", "--search-url", "--output")
def _list_pending_searches(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the searches to run before the next price refresh."""
    return prices.due_searches(
        warehouse, options.run_time, options.months, options.search_url
    )


@_register_command("read-notices", "--output")
def _parse_notices(warehouse: Warehouse, options: Options) -> DataFrame:
    """Extract page text and table rows from downloaded PDFs that have not been parsed yet."""
    return reading.read_pending_notices(warehouse, options.run_time)


@_register_command("ingest", "--site-root", "--output")
def _ingest(warehouse: Warehouse, options: Options) -> DataFrame:
    """Ingest the linked notices that have not been attempted yet."""
    result = ingest.ingest_notices(warehouse, options.run_time, options.site_root)
    RunLog(warehouse, options.run_time).ingested()
    return result.ledger_rows


@_register_command("retry", "--output")
def _retry_failed(warehouse: Warehouse, options: Options) -> DataFrame:
    """Retry the notices for which every previous attempt failed."""
    return ingest.retry_failed_notices(warehouse, options.run_time)


@_register_command("reload-amended")
def _reload_amended(warehouse: Warehouse, options: Options) -> None:
    """Replace the lots of amended notices, retaining the previous lots as history."""
    ingest.reload_amended_notices(warehouse, options.run_time)


@_register_command("ingest-files", "folder", "--unruled-tables", "--output")
def _ingest_files(warehouse: Warehouse, options: Options) -> DataFrame:
    """Ingest a directory of PDF notices."""
    result = ingest.ingest_notice_files(
        warehouse,
        options.folder,
        options.run_time,
        unruled_tables=options.unruled_tables,
    )
    return result.ledger_rows


@_register_command("decode", *_DECODE_ARGUMENTS)
def _decode(warehouse: Warehouse, options: Options) -> None:
    """Decode the staged VINs that are missing from the decoded table."""
    decode.decode_vehicles(
        warehouse,
        options.run_time,
        options.add_columns,
        options.max_columns,
        options.keep_variables,
    )
    RunLog(warehouse, options.run_time).decoded()


@_register_command("vehicles", "variables", "--output")
def _list_vehicles(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the decoded vehicles, adding a column for each requested stored variable."""
    columns = {variable: variable for variable in options.variables}
    return with_variables(
        warehouse.read("decoded"), warehouse.read("further_attributes"), columns
    )


@_register_command("decode-into", "--target", "--name-limit", "--output")
def _decode_into_table(warehouse: Warehouse, options: Options) -> DataFrame:
    """Decode the staged VINs missing from a target table, populating its existing columns."""
    return target_table.decode_into_table(
        warehouse, options.target, options.run_time, options.name_limit
    )


@_register_command(
    "decode-into-database", "--connection", "--database-table", "--name-limit"
)
def _decode_into_database(warehouse: Warehouse, options: Options) -> None:
    """Decode the staged VINs missing from a database table, populating its existing columns."""
    database = _build_database(warehouse, options)
    table = options.database_table or "decoded"
    target_table.decode_into_database(
        warehouse, database, table, options.run_time, options.name_limit
    )


@_register_command("migrate", "--target", "--name-limit", "--output")
def _migrate(warehouse: Warehouse, options: Options) -> DataFrame:
    """Copy the decoded vehicles into a typed target table and audit rejected values."""
    return target_table.migrate_to_table(
        warehouse, options.target, options.run_time, options.name_limit
    )


@_register_command(
    "migrate-to-database", "--connection", "--database-table", "--name-limit"
)
def _migrate_to_database(warehouse: Warehouse, options: Options) -> None:
    """Copy the decoded vehicles into a typed database table and audit rejected values."""
    database = _build_database(warehouse, options)
    table = options.database_table or "decoded"
    target_table.migrate_to_database(
        warehouse, database, table, options.run_time, options.name_limit
    )


@_register_command("retype", "source", "--target", "--name-limit", "--output")
def _migrate_schema(warehouse: Warehouse, options: Options) -> DataFrame:
    """Copy a table into a target with a different schema and restore its audited values."""
    return target_table.retype_table(
        warehouse, options.source, options.target, options.run_time, options.name_limit
    )


@_register_command("redecode", "--output")
def _redecode(warehouse: Warehouse, options: Options) -> DataFrame:
    """Refresh the decoded table after a decoder update."""
    return decode.redecode(warehouse, options.run_time)


@_register_command("export", "--export", "--lots-per-page")
def _export(warehouse: Warehouse, options: Options) -> None:
    """Publish the catalog and print its output directory."""
    print(
        export.export_catalog(
            warehouse, options.export, options.run_time, options.lots_per_page
        )
    )
    RunLog(warehouse, options.run_time).exported(options.export)


@_register_command("export-array", "--export")
def _export_array(warehouse: Warehouse, options: Options) -> None:
    """Publish the catalog as a single indented JSON array and print the file path."""
    print(export.export_catalog_array(warehouse, options.export, options.run_time))


@_register_command(
    "decode-and-export", "--export", "--lots-per-page", *_DECODE_ARGUMENTS
)
def _decode_and_export(warehouse: Warehouse, options: Options) -> None:
    """Decode the new VINs, then publish the catalog."""
    _decode(warehouse, options)
    _export(warehouse, options)


@_register_command("import-catalog", "folder", "--arrays", "--output")
def _import_catalog(warehouse: Warehouse, options: Options) -> DataFrame:
    """Flatten a directory of catalog files to one row per lot."""
    import_fn = (
        export.import_catalog_arrays if options.arrays else export.import_catalog
    )
    return import_fn(warehouse, options.folder, options.run_time)


@_register_command("compare-editions", "old", "new", "--output")
def _compare_catalogs(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the vehicles that were added, withdrawn or changed between two catalog versions."""
    return export.compare_editions(
        warehouse, options.old, options.new, options.run_time
    )


@_register_command("refresh-prices", "--months", "--search-url", "--output")
def _refresh_prices(warehouse: Warehouse, options: Options) -> DataFrame:
    """Refresh missing and stale prices, and report the search keys that returned no price."""
    prices.refresh_prices(
        warehouse, options.run_time, options.months, options.search_url
    )
    RunLog(warehouse, options.run_time).priced()
    return warehouse.read("unpriced_searches")


@_register_command("backfill-prices")
def _backfill_prices(warehouse: Warehouse, options: Options) -> None:
    """Backfill the price observation and aggregate tables from the search history."""
    prices.backfill_observations(warehouse, options.run_time)
    prices.backfill_aggregates(warehouse, options.run_time)


@_register_command("compact", "state_table")
def _compact(warehouse: Warehouse, options: Options) -> None:
    """Compact a state table into one version; staging is also deduplicated and sorted by date."""
    if options.state_table == "staging":
        maintenance.compact_staging(warehouse, options.run_time)
    else:
        warehouse.table(options.state_table).compact(run_tag(options.run_time))


@_register_command("sketch-vehicles")
def _sketch_vehicles(warehouse: Warehouse, options: Options) -> None:
    """Store a distinct-count sketch of vehicles per month and borough."""
    maintenance.store_vehicle_sketches(warehouse, options.run_time)


@_register_command("train-valuation", "--model")
def _train_valuation(warehouse: Warehouse, options: Options) -> None:
    """Train the valuation model on all stored offers and save it."""
    valuation.train_offer_model(warehouse.read("price_observations"), options.model)


@_register_command("score-offers", "--model", "--output")
def _score_offers(warehouse: Warehouse, options: Options) -> DataFrame:
    """Score the stored offers with a saved valuation model."""
    return valuation.score_offers(warehouse.read("price_observations"), options.model)


def _build_database(warehouse: Warehouse, options: Options) -> Database:
    config = tomllib.loads(Path(options.connection).read_text(encoding="utf-8"))
    properties = {name: str(value) for name, value in config.items()}
    return Database(warehouse.spark, properties.pop("url"), properties)


@_register_command(
    "from-database", "state_table", "--connection", "--database-table", "--split-on"
)
def _import_from_database(warehouse: Warehouse, options: Options) -> None:
    """Overwrite a state table with a table from a relational database."""
    table_name = options.state_table
    database = _build_database(warehouse, options)
    database_sync.load_from_database(
        warehouse,
        table_name,
        database,
        options.database_table or table_name,
        options.run_time,
        options.split_on,
    )


@_register_command(
    "to-database", "state_table", "--connection", "--database-table", "--whole"
)
def _export_to_database(warehouse: Warehouse, options: Options) -> None:
    """Append or upsert a run's rows from a state table into a relational database."""
    table_name = options.state_table
    database = _build_database(warehouse, options)
    run_time_filter = None if options.whole else options.run_time
    database_sync.publish_to_database(
        warehouse,
        table_name,
        database,
        options.database_table or table_name,
        run_time_filter,
    )


@_register_command("prices-to-database", "--connection", "--whole")
def _merge_prices_to_database(warehouse: Warehouse, options: Options) -> None:
    """Merge a run's changes to both price tables into a relational database."""
    run_time_filter = None if options.whole else options.run_time
    database_sync.publish_prices(
        warehouse, _build_database(warehouse, options), run_time_filter
    )


@_register_command("stream-urls", "--interval", "--site-root")
def _stream_urls(warehouse: Warehouse, options: Options) -> None:
    """Queue new notice URLs from incoming index pages."""
    notice_streams.queue_new_urls(
        warehouse, options.interval, options.site_root
    ).awaitTermination()


@_register_command("stream-ingest", "--interval", "--site-root")
def _stream_ingest(warehouse: Warehouse, options: Options) -> None:
    """Ingest notices as their downloads arrive."""
    query = notice_streams.ingest_responses(
        warehouse, options.interval, options.site_root
    )
    query.awaitTermination()


@_register_command("stream-ledger-health", "--interval")
def _stream_ledger_health(warehouse: Warehouse, options: Options) -> None:
    """Monitor the failure rate of incoming ledger rows."""
    notice_streams.watch_ledger_health(warehouse, options.interval).awaitTermination()


@_register_command("stream-decode", "--interval")
def _stream_decode(warehouse: Warehouse, options: Options) -> None:
    """Decode the VINs of incoming lots."""
    lot_streams.decode_staged_lots(warehouse, options.interval).awaitTermination()


@_register_command("stream-catalog", "--interval", "--export", "--decode")
def _stream_catalog(warehouse: Warehouse, options: Options) -> None:
    """Update the catalog as lots are added, corrected or withdrawn."""
    query = lot_streams.publish_catalog(
        warehouse, options.export, options.run_time, options.interval, options.decode
    )
    query.awaitTermination()


@_register_command("stream-episodes", "--interval")
def _stream_episodes(warehouse: Warehouse, options: Options) -> None:
    """Track each vehicle's relisting episodes as lots arrive."""
    lot_streams.track_relisting_episodes(warehouse, options.interval).awaitTermination()


@_register_command("stream-aggregates", "--interval")
def _stream_aggregates(warehouse: Warehouse, options: Options) -> None:
    """Update the price aggregates from incoming search result pages."""
    price_streams.update_price_aggregates(
        warehouse, options.interval
    ).awaitTermination()


@_register_command("stream-observations", "--interval")
def _stream_observations(warehouse: Warehouse, options: Options) -> None:
    """Update the price observations from incoming price and mileage strings."""
    price_streams.update_price_observations(
        warehouse, options.interval
    ).awaitTermination()


@_register_command("unpaired", "--output")
def _list_unmatched(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the streamed price and mileage records that are still unmatched."""
    return price_streams.get_unpaired_texts(warehouse)


@_register_command("read", "state_table", "--output")
def _read_state_table(warehouse: Warehouse, options: Options) -> DataFrame:
    """Read the current snapshot of a state table."""
    return warehouse.read(options.state_table)


@_register_command("query", "query", "--output")
def _run_query(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a report, or a dry run of a job, against the current state without modifying it."""
    query = get_all_queries()[options.query]
    if "run_time" in inspect.signature(query).parameters:
        return query(warehouse.spark, warehouse, run_time=options.run_time)
    return query(warehouse.spark, warehouse)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="lotflow", description="Vehicle auction data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, is_stream="--interval" in arg_names)
        for arg_name in (*_SHARED_ARGUMENTS, *arg_names):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Any failure exits the process with a non-zero status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("lotflow")
    logger.setLevel(logging.INFO)
    logger.info("To resume this run, pass --run-time %s", options.run_time.isoformat())
    inputs = InputTables(build_session(), options.inputs, dict(options.table))
    # Skip schema validation for streams, which may start on an empty directory.
    if not options.is_stream:
        inputs.check_schemas(filter(inputs.provides, schemas.TABLE_SCHEMAS))
    result_df = options.run(
        Warehouse(inputs, options.state, partitions=options.partitions), options
    )
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)

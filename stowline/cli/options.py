"""Command-line option definitions for job parameters."""

from __future__ import annotations

import argparse
import re
from decimal import Decimal
from pathlib import Path

from stowline.functions.attributes import COMPARISONS, NUMBER_TYPE
from stowline.functions.cells import value_pattern
from stowline.models.phone_detector import SENSITIVITIES, PhoneDetector
from stowline.plans.index import REPORTS

Condition = tuple[str, str, str | Decimal]

_CONDITION = re.compile(
    rf"(?P<name>[^<=>]+?) *(?P<comparison>{'|'.join(COMPARISONS)}) *"
    rf"(?:'(?P<text>.*)'|(?P<number>{value_pattern(NUMBER_TYPE)}))"
)


def condition(argument: str) -> Condition:
    """Parse a filter such as ``size > 12`` or ``size = 'Small'``. Quoted operands are strings."""
    if not (match := _CONDITION.fullmatch(argument.strip())):
        raise argparse.ArgumentTypeError(
            "expected a condition like size > 12 or size = 'Small'"
        )
    operand = Decimal(match["number"]) if match["number"] else match["text"]
    return match["name"], match["comparison"], operand


def saved_detector(file: str) -> PhoneDetector:
    """The detector in a file that ``train-detector`` has written."""
    return PhoneDetector.from_json(Path(file).read_text("utf-8"))


_SWITCH = {"action": argparse.BooleanOptionalAction}

OPTIONS = {
    # Paths
    "data_dir": {"help": "the folder that holds the tables as <name>.parquet"},
    "data_source": {"help": "the folder that holds the CSV exports"},
    "data_root": {
        "help": "what relative prefixes lie below, by default the manifest's folder"
    },
    "input_path": {"help": "a CSV file, or a folder with all that is nested in it"},
    "csv_path": {"help": "the folder of flight CSV files"},
    "lake_path": {"help": "the folder that holds the year=<year> folders"},
    "manifest_path": {"help": "the JSON manifest"},
    "products_path": {"help": "the product catalogue as Parquet"},
    "output": {
        "help": "the folder of the job's tables and checkpoint; reuse it to resume"
    },
    "output_path": {"help": "the folder to write to"},
    "output_uri": {"help": "the folder to replace with the result"},
    "table_path": {"help": "the folder of a stored table"},
    "notes_path": {"help": "Parquet with a body and its marked phone_spans"},
    "detector_file": {"help": "the new local file for the detector"},
    # Tables
    "multi_line": {
        **_SWITCH,
        "help": "CSV cells may hold line feeds, so files cannot be split",
    },
    "replace_years": {
        **_SWITCH,
        "help": "replace each delivered year instead of adding to it",
    },
    "key": {"nargs": "+", "help": "the key's columns"},
    "cluster_by": {"nargs": "+", "help": "the columns by which rows are looked up"},
    "database": {"help": "the database's name"},
    "location": {
        "help": "the folder of a new database, by default in Spark's warehouse"
    },
    "table": {"help": "the table's name"},
    "months": {"type": int, "nargs": "+", "help": "the monthly folders to register"},
    "since": {"help": "the first yearly folder to read, compared as text"},
    # Reports
    "name": {
        "choices": REPORTS,
        "metavar": "REPORT",
        "help": f"one of {', '.join(REPORTS)}",
    },
    "query": {"help": "the Spark SQL to run"},
    "limit": {"type": int, "help": "the length of the ranking"},
    # Redaction
    "columns": {"nargs": "+", "help": "the columns to take from every file, by name"},
    "detector": {
        "type": saved_detector,
        "help": "a file that train-detector has written",
    },
    "spare": {"nargs": "+", "help": "columns to leave as they are, such as ids"},
    "mask": {"help": "the text that replaces a phone number"},
    "mode": {
        "choices": ("errorifexists", "append", "overwrite"),
        "help": "if the output exists",
    },
    "partition_keys": {"nargs": "+", "help": "the columns to make folders of"},
    "sensitivity": {
        "choices": SENSITIVITIES,
        "help": "judge by context, not by the fixed rules",
    },
    # Item store
    "store_path": {"help": "the store's folder"},
    "store_name": {"help": "the list in each request that is meant for this store"},
    "request_files": {
        "nargs": "+",
        "help": "JSON files or folders, in the order to apply them",
    },
    "max_puts": {"type": int, "help": "the items in one request"},
    "clientid": {"help": "the partition key to fetch"},
    "attributes": {"nargs": "+", "help": "return only these attributes"},
    "where": {
        "type": condition,
        "help": 'a filter such as "size > 12" or "size = \'Small\'"',
    },
    "max_items": {"type": int, "help": "return no more items than this"},
    "page_size": {
        "type": int,
        "help": "return one page of this many items, in key order",
    },
    "after": {
        "nargs": 2,
        "metavar": ("CLIENTID", "CREATED"),
        "help": "the last key read so far",
    },
    # Streaming
    "every": {
        "help": "keep running, a batch per interval such as '1 minute'; else catch up"
    },
    "period_minutes": {"type": int, "help": "the length of a period"},
    "threshold": {
        "type": float,
        "help": "the mean usage in percent above which to alarm",
    },
    "in_a_row": {"type": int, "help": "the breaching minutes that it takes to alarm"},
    "wait_minutes": {
        "type": int,
        "help": "how long a period stays open for late samples",
    },
    "flush": {**_SWITCH, "help": "close the open periods too, once caught up"},
    "allowed_delay_minutes": {
        "type": int,
        "help": "the delay beyond which a sample is late",
    },
    "share": {
        "type": float,
        "help": "the share of all deliveries that makes a key hot",
    },
}

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lotflow.llm.recipes import TOKENIZER_FILE


@pytest.fixture(scope="session")
def frame(spark):
    """Create a DataFrame from tuples, using the document schema by default."""

    def create_df(rows, columns="doc_id long, text string"):
        schema = StructType.fromDDL(columns)
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def small_tasks(configure, many_partitions):
    """Split small inputs across many blocks, files and partitions to mimic large ones."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )


@pytest.fixture(scope="session")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="session")
def token_ids(tokenizer_file):
    """Encode a whole text to token IDs directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

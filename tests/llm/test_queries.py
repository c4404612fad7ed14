"""Test the built-in corpus queries against their reference SQL and through the CLI."""

import pyarrow.parquet as pq
import pytest

from earshot.llm import queries, queries_sql
from earshot.llm.__main__ import COMMANDS, main
from earshot.llm.token_files import read_token_files
from tests.llm.made_up import write_corpus
from tests.support import assert_matches_sql, assert_rows, sample_folder


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_groups, queries_sql.JACCARD_GROUPS),
        (queries.bm25_search, queries_sql.BM25_SEARCH),
    ],
    ids=["groups", "search"],
)
def test_query_matches_reference_sql(spark, query, sql):
    folder = sample_folder("sf0.001")
    documents = pq.read_table(f"{folder}/documents.parquet")
    assert_matches_sql(query(spark, folder), sql, folder, documents=documents)


def test_cli_commands_write_output(spark, ids_of, tmp_path):
    folder = write_corpus(tmp_path, [(1, "one text")])
    main(["document_fingerprints", folder, f"{folder}/prints"])
    main(["orc_token_files", folder, f"{folder}/report", f"{folder}/ids"])

    assert len(spark.read.parquet(f"{folder}/prints").first().fingerprint) == 16
    stored = read_token_files(spark, f"{folder}/ids").select("doc_id", "token_ids")
    assert_rows(stored, [(1, ids_of("one text"))])


def test_cli_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in COMMANDS)

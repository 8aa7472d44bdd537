import duckdb
import pyarrow as pa

from marketlens.definitions import render_sql_definition
from marketlens.llm.lines import drop_repeated_lines, line_dedup_digests
from tests.llm.support import make_corpus, is_jvm_only_plan
from tests.support import assert_same_rows


def test_digests_match_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(render_sql_definition("line_dedup_digests")))
    digests = line_dedup_digests(spark, sample_dir)
    assert_same_rows(digests, expected)
    assert is_jvm_only_plan(digests)


def test_keeps_duplicate_lines_only_in_lowest_id_document(spark):
    lines = [f"line number {i}" for i in range(30_000)]
    rows = [
        (-1, "Subscribe now\nSubscribe now\nÉcole ouverte\n123456789"),
        (
            2,
            " \tsubscribe NOW\r\nown line here\nown line here\nécole ouverte\n123456789\nSUBSCRIBE NOW\n",
        ),
        (3, "ÉCOLE OUVERTE"),
        (4, None),
        (5, ""),
        *[(6, "a repeated row")] * 2,
        (None, "own line here"),
        (7, "\n".join(lines[::2])),
        (8, "\n".join(lines)),
    ]
    assert_same_rows(
        drop_repeated_lines(make_corpus(spark, rows)),
        [
            (-1, 4, 0, rows[0][1]),
            (2, 7, 2, "own line here\nown line here\nécole ouverte\n123456789\n"),
            (3, 1, 1, ""),
            (4, 1, 0, ""),
            (5, 1, 0, ""),
            (6, 1, 0, "a repeated row"),
            (7, 15_000, 0, "\n".join(lines[::2])),
            (8, 30_000, 15_000, "\n".join(lines[1::2])),
        ],
    )


def test_threshold_counts_documents_not_line_occurrences(spark):
    docs = make_corpus(spark, [(1, "ab\ncd"), (2, "ab\nab\ncd"), (3, "cd")])
    assert_same_rows(
        drop_repeated_lines(docs, 3, 2).select("doc_id", "text"),
        [(1, "ab\ncd"), (2, "ab\nab"), (3, "")],
    )


def test_empty_corpus_yields_empty_result(spark):
    assert drop_repeated_lines(make_corpus(spark, [])).isEmpty()

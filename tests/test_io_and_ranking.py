"""Recommendations, workbook decoding, stored tables, ranking, merges and streams."""

from __future__ import annotations

import io
import os
import random
import tempfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import recommend, rfm
from tillroll.operators.ranking import exact_rank
from tillroll.plans import incremental, segments
from tillroll.sources import rules as rule_source
from tillroll.sources import tables
from tillroll.sources.workbooks import read_workbooks, workbook_files, workbook_headers
from tillroll.streaming import jobs as streams
from tillroll.streaming import sources


def test_recommendations(spark):
    # A rule sheet made up for the test.
    sheet = spark.createDataFrame(
        [("A, B", "C", "0.03", "0.9", "2.0"), ("A ", "C, D", "0.05", "0.6", "3.0"), ("C", "A", "0.05", "0.7", "4.0")],
        "antecedents string, consequents string, support string, confidence string, lift string",
    )
    loaded = rule_source.load_rules(sheet)
    catalogue = sorted(r["product"] for r in recommend.rule_products(loaded).collect())
    assert catalogue == ["A", "B", "C", "D"]
    got = [tuple(r) for r in recommend.recommend(loaded, "A").collect()]
    assert got == [(1, "C", 0.05, 0.9, 3.0), (2, "D", 0.05, 0.6, 3.0)]
    assert recommend.recommend(loaded, "D").count() == 0
    every = {(r["item"], r["rank"], r["product"]) for r in recommend.recommend_all_products(loaded).collect()}
    assert ("A", 1, "C") in every and not any(item == "D" for item, _, _ in every)


def test_rule_sheet_coercion(spark):
    # Damaged metric and item cells made up for the test.
    sheet = spark.createDataFrame(
        [(None, "", "n/a", "NaN", " 1.5\t"), ("X", "Y", None, "", "nan")],
        "antecedents string, consequents string, support string, confidence string, lift string",
    )
    rows = rule_source.load_rules(sheet).collect()
    assert [r["antecedent_items"] for r in rows] == [[], ["X"]]
    assert rows[0]["lift"] == 1.5 and rows[0]["support"] is None and rows[0]["confidence"] is None
    strength = recommend.rule_strength(rule_source.load_rules(sheet)).collect()
    assert strength[0]["label"] == "nan -> " and strength[0]["weight"] == 4.5
    assert strength[1]["weight"] == 0.0


def test_rule_sheet_missing_columns(spark):
    with pytest.raises(KeyError):
        rule_source.load_rules(spark.createDataFrame([("a", "b")], "antecedents string, consequents string"))


def _xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A minimal workbook made up for the test: inline strings for text,
    numbers as values, a date style for floats written as ('date', serial)."""
    names = list(sheets)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(
                f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                for i in range(len(names))
            )
            + "</Relationships>",
        )
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>Invoice</t></si></sst>')
        for i, name in enumerate(names):
            rows = []
            for r, cells in enumerate(sheets[name], start=1):
                out = []
                for c, value in enumerate(cells):
                    ref = f"{chr(65 + c)}{r}"
                    if value is None:
                        continue
                    if value == "SHARED0":
                        out.append(f'<c r="{ref}" t="s"><v>0</v></c>')
                    elif isinstance(value, tuple):
                        out.append(f'<c r="{ref}" s="1"><v>{value[1]}</v></c>')
                    elif isinstance(value, str):
                        out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>')
                    else:
                        out.append(f'<c r="{ref}"><v>{value}</v></c>')
                rows.append(f'<row r="{r}">{"".join(out)}</row>')
            z.writestr(
                f"xl/worksheets/sheet{i + 1}.xml",
                '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                + "".join(rows)
                + "</sheetData></worksheet>",
            )
    return buf.getvalue()


HEADER_A = ["SHARED0", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", " Customer  ID ", "Country"]
HEADER_B = ["Country", "\tPRICE", "Quantity", "Invoice", "StockCode", "Description", "Customer ID", "invoicedate "]


def test_workbook_decoding(spark):
    first = _xlsx(
        {
            "Year 2009-2010": [HEADER_A, [489434, 85048, "MUG ", 12, ("date", 40148.5), 2.5, 13085.0, "United Kingdom"]],
            "Year 2010-2011": [HEADER_A, ["C489449", "22087A", None, -3, ("date", 40513.25), 0.85, None, "France"]],
        }
    )
    second = _xlsx(
        {
            "Year 2009-2010": [HEADER_B, ["UK", 1.25, 6, 500001, "POST", "POSTAGE", 12346.0, ("date", 40148.0)]],
            "Year 2010-2011": [HEADER_B, ["UK", 1.25, 6, 500001, "POST", "POSTAGE", 12346.0, ("date", 40148.0)]],
            "Notes": [["ignored"]],
        }
    )
    files = spark.createDataFrame([("a.xlsx", first), ("b.xlsx", second)], "file_name string, content binary")
    rows = sorted(read_workbooks(files, partitions=2).collect(), key=lambda r: (r["invoice"], r["country"]))
    assert [r["invoice"] for r in rows] == ["489434", "500001", "500001", "C489449"]
    top = rows[0]
    assert (top["stockcode"], top["description"], top["quantity"], top["price"], top["customer_id"]) == (
        "85048", "MUG ", 12, 2.5, 13085.0
    )
    assert str(top["invoicedate"]) == "2009-12-01 12:00:00"
    assert rows[3]["customer_id"] is None and rows[3]["description"] is None
    headers = workbook_headers(files).filter(F.col("file_name") == "b.xlsx").collect()
    assert sorted({r["column_name"] for r in headers}) == sorted(
        ["country", "price", "quantity", "invoice", "stockcode", "description", "customer_id", "invoicedate"]
    )


def test_workbook_missing_sheet_fails(spark):
    broken = _xlsx({"Year 2009-2010": [HEADER_A]})
    files = spark.createDataFrame([("c.xlsx", broken)], "file_name string, content binary")
    with pytest.raises(Exception, match="lacks sheet"):
        read_workbooks(files).collect()


def test_stored_tables_are_versioned(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "t")
    assert tables.read_table(spark, path, missing_ok=True) is None
    tables.write_table(spark.range(3), path)
    tables.write_table(spark.range(5), path)
    assert tables.read_table(spark, path).count() == 5


def test_csv_keeps_spaces_and_quotes(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "csv")
    rows = [(" lead", 'say "hi"'), ("trail ", "a, b"), (None, "")]
    schema = "a string, b string"
    tables.write_csv(spark.createDataFrame(rows, schema), path)
    back = {tuple(r) for r in tables.read_csv(spark, path, schema).collect()}
    assert (" lead", 'say "hi"') in back and ("trail ", "a, b") in back


def test_segments_missing_file_reads_empty(spark, scratch):
    assert segments.load_segments(spark, os.path.join(scratch, "nothing-here")).count() == 0


def test_exact_rank_matches_window(spark):
    rng = random.Random(3)
    rows = [(str(rng.randint(1, 4000)), rng.randint(1, 5)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "customer_id string, freq int").dropDuplicates(["customer_id"])
    want = df.withColumn("r", F.row_number().over(Window.orderBy("freq", "customer_id")))
    for parts in (1, 7):
        got = exact_rank(df.repartition(parts), [F.col("freq").asc(), F.col("customer_id").asc()], "r")
        assert sorted(map(tuple, got.select("customer_id", "r").collect())) == sorted(
            map(tuple, want.select("customer_id", "r").collect())
        )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 20000])
def test_approximate_scores_stay_near_exact(spark, count):
    rng = random.Random(4)
    rows = [(f"{i}", rng.randint(0, 400), rng.randint(1, 30), float(rng.randint(1, 10**6)) / 100) for i in range(count)]
    metrics = spark.createDataFrame(rows, "customer_id string, recency_days bigint, frequency bigint, monetary double")
    exact = {r["customer_id"]: r for r in rfm.quintile_scores(metrics).collect()}
    for r in rfm.rfm_ranks(metrics).collect():
        buckets = [max(1, (5 * (rank - 1) + count - 2) // (count - 1)) if count > 1 else 1 for rank in (r["r_rank"], r["f_rank"], r["m_rank"])]
        mine = exact[r["customer_id"]]
        assert [6 - mine["r_score"], mine["f_score"], mine["m_score"]] == buckets
    approx = rfm.rfm_scores_approx(metrics).collect()
    ranks = {r["customer_id"]: r for r in rfm.rfm_ranks(metrics).collect()}
    n = len(rows)
    edges = [rfm.last_rank(b, n) for b in range(1, 5)]
    assert len(approx) == count
    for row in approx:
        e = exact[row["customer_id"]]
        for score, rank in (("r_score", "r_rank"), ("f_score", "f_rank"), ("m_score", "m_rank")):
            assert 1 <= row[score] <= 5
            if row[score] != e[score]:
                assert abs(row[score] - e[score]) == 1
                assert min(abs(ranks[row["customer_id"]][rank] - b) for b in edges) <= 0.01 * n


def _sheet_folder(spark, root, raw_rows, pieces=3):
    """A data folder whose two sheet tables are folders of several files,
    so a stream sees several batches."""
    schema = (
        "invoice string, stockcode string, description string, quantity bigint, "
        "invoicedate string, price double, customer_id double, country string"
    )
    for name in ("sheet_2009_2010", "sheet_2010_2011"):
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        for k in range(pieces):
            part = [r for i, r in enumerate(raw_rows) if i % pieces == k]
            pd.DataFrame(part, columns=[c.split()[0] for c in schema.split(", ")]).astype(
                {"quantity": "Int64"}
            ).to_parquet(os.path.join(folder, f"part-{k}.parquet"))
    return root


# Invoice lines made up for the test, including a cancellation, a guest sale
# and a junk date.
LINES = [
    ("1", "A", "MUG", 2, "2011-01-01 10:00:00", 1.5, 7.0, "UK"),
    ("1", "B", "BOWL", 1, "2011-01-01 10:00:00", 4.0, 7.0, "UK"),
    ("2", "A", "MUG", 1, "2011-02-01 10:00:00", 1.5, 8.0, "France"),
    ("2", "A", "MUG", 1, "2011-02-01 10:00:00", 1.5, 8.0, "France"),
    ("3", "C", None, 3, "junk", 2.0, 7.0, "France"),
    ("C4", "A", "MUG", -1, "2011-03-01 10:00:00", 1.5, 7.0, "UK"),
    ("5", "B", "BOWL", 2, "2011-03-02 10:00:00", 4.0, None, "UK"),
]


def test_streams_over_several_batches_and_restart(spark, scratch, monkeypatch):
    # One file a batch.
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    data = _sheet_folder(spark, tempfile.mkdtemp(dir=scratch), LINES)
    store = tempfile.mkdtemp(dir=scratch)
    first = sorted(map(tuple, streams.kpis_by_country_stream(spark, data, store).collect()))
    again = sorted(map(tuple, streams.kpis_by_country_stream(spark, data, store).collect()))
    assert first == again
    # Both sheets hold the same lines, so every figure is doubled except the
    # distinct counts.
    assert first == [("France", 2 * (3.0 + 6.0), 2, 2 * 9.0 / 2), ("UK", 2 * 7.0, 1, 14.0)]
    baskets = {r["invoice"]: r["items"] for r in streams.baskets_stream(spark, data, store).collect()}
    assert baskets == {"1": ["BOWL", "MUG"], "2": ["MUG"]}
    clean = streams.clean_lines_stream(spark, data, store)
    assert clean.count() == 2 * 5
    assert streams.clean_lines_stream(spark, data, store).count() == 2 * 5


def test_merge_is_idempotent(spark, scratch):
    data = _sheet_folder(spark, tempfile.mkdtemp(dir=scratch), LINES, pieces=1)
    store = tempfile.mkdtemp(dir=scratch)
    first = sorted(map(tuple, incremental.rfm_metrics_upsert(spark, data, store).collect()))
    again = sorted(map(tuple, incremental.rfm_metrics_upsert(spark, data, store).collect()))
    assert first == again
    by_id = {r[0]: r for r in first}
    # Invoice 1 appears in both sheets but counts once; spend counts twice.
    assert by_id["7"][2] == 1 and by_id["7"][3] == 2 * 7.0
    assert by_id["8"][2] == 1 and by_id["8"][3] == 2 * 3.0


def test_workbook_folder_source(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    book = _xlsx(
        {
            "Year 2009-2010": [HEADER_A, [1, "A", "X", 1, ("date", 40000.0), 1.0, 5.0, "UK"]],
            "Year 2010-2011": [HEADER_A, [2, "B", "Y", 2, ("date", 40400.0), 2.0, 6.0, "UK"]],
        }
    )
    with open(os.path.join(folder, "shop.xlsx"), "wb") as handle:
        handle.write(book)
    files = read_workbooks(workbook_files(spark, folder))
    assert sorted(r["invoice"] for r in files.collect()) == ["1", "2"]


def test_streams_pick_up_late_files_without_double_counting(spark, scratch, monkeypatch):
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    from tillroll.operators import reports
    from tillroll.plans.common import clean_lines

    data = tempfile.mkdtemp(dir=scratch)
    store = tempfile.mkdtemp(dir=scratch)
    late = os.path.join(scratch, f"late-{os.path.basename(data)}")
    os.makedirs(late)
    _sheet_folder(spark, data, LINES, pieces=3)
    # Hold back one file of each sheet, run, then let it arrive and run again.
    held = []
    for name in ("sheet_2009_2010", "sheet_2010_2011"):
        source = os.path.join(data, f"{name}.parquet", "part-2.parquet")
        target = os.path.join(late, f"{name}-part-2.parquet")
        os.replace(source, target)
        held.append((target, source))
    partial = streams.kpis_by_country_stream(spark, data, store).count()
    assert partial >= 1
    for target, source in held:
        os.replace(target, source)
    got = sorted(map(tuple, streams.kpis_by_country_stream(spark, data, store).collect()))
    want = sorted(map(tuple, reports.kpis_by_country(clean_lines(spark, data)).collect()))
    assert got == want
    products = sorted(map(tuple, streams.product_revenue_stream(spark, data, store).collect()))
    assert products == sorted(map(tuple, reports.product_revenue(clean_lines(spark, data)).collect()))


def test_replayed_batches_count_once(spark, scratch):
    from pyspark.sql import types as T

    from tillroll.streaming.state import append_log, resolve

    root = tempfile.mkdtemp(dir=scratch)
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    sink = append_log(f"{root}/log")
    sink(spark.createDataFrame([("a", 2), ("b", 1)], schema), 0)
    # A batch that failed after writing is replayed with the same rows.
    sink(spark.createDataFrame([("a", 3)], schema), 1)
    sink(spark.createDataFrame([("a", 3)], schema), 1)
    current = {r["k"]: r["n"] for r in resolve(spark, root, schema, ["k"]).collect()}
    assert current == {"a": 3, "b": 1}
    sink(spark.createDataFrame([("b", 4)], schema), 2)
    again = {r["k"]: r["n"] for r in resolve(spark, root, schema, ["k"]).collect()}
    assert again == {"a": 3, "b": 4}

    latest_root = tempfile.mkdtemp(dir=scratch)
    latest = append_log(f"{latest_root}/log")
    latest(spark.createDataFrame([("a", 1)], schema), 0)
    latest(spark.createDataFrame([("a", 7)], schema), 1)
    latest(spark.createDataFrame([("a", 7)], schema), 1)
    assert [tuple(r) for r in resolve(spark, latest_root, schema, ["k"]).collect()] == [("a", 7)]


def test_merge_ignores_a_stopped_attempt(spark, scratch):
    from tillroll.operators.cleaning import clean_transactions

    schema = (
        "invoice string, stockcode string, description string, quantity bigint, "
        "invoicedate string, price double, customer_id double, country string"
    )
    lines = clean_transactions(spark.createDataFrame(LINES, schema))
    clean_store = tempfile.mkdtemp(dir=scratch)
    incremental.merge_batch(spark, clean_store, lines, "first")
    want = sorted(map(tuple, incremental.merge_batch(spark, clean_store, lines, "second").collect()))

    store = tempfile.mkdtemp(dir=scratch)
    incremental.merge_batch(spark, store, lines, "first")
    # Leftovers of a second merge stopped before its manifest was written.
    spark.createDataFrame([("7", "1")], "customer_id string, invoice string").write.parquet(f"{store}/pairs/zz-stopped")
    spark.createDataFrame([("7", None, 99, None)], incremental.METRICS_SCHEMA).write.parquet(f"{store}/metrics/zz-stopped")
    got = sorted(map(tuple, incremental.merge_batch(spark, store, lines, "second").collect()))
    assert got == want
    assert sorted(map(tuple, incremental.merge_batch(spark, store, lines, "second").collect())) == want

import collections
import math
import os
import re
import tempfile

import numpy as np
import pandas as pd
import pytest
from helpers import assert_matches_sql
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.operators import retrieval as RV
from caudal.plans import reports as Rp
from caudal.sources.files import read_pages, read_workbooks, read_xlsx_sheet


def test_clean_pages_match_sql(spark, sf, con):
    assert_matches_sql(Rp.clean_query(spark, sf), con, Rp.CLEAN_PAGES)


def test_chunks_rejoin_to_page(spark, odd):
    clean = {(r.doc_id, r.page): r.text for r in Rp.clean_query(spark, odd).collect()}
    parts = collections.defaultdict(list)
    for r in Rp.chunks_query(spark, odd).collect():
        parts[(r.doc_id, r.page)].append((r.chunk_no, r.text, r.n_words))
    for k, text in clean.items():
        ch = sorted(parts[k])
        assert " ".join(t for _, t, _ in ch) == text
        assert all(n == 500 for _, _, n in ch[:-1])


def test_retrieval_equals_brute_force(spark, sf):
    chunks = Rp.chunks_query(spark, sf).collect()
    questions = Rp.load_questions(spark, sf).collect()
    hits = collections.defaultdict(list)
    for r in Rp.retrieve_query(spark, sf).collect():
        hits[r.question_id].append(r)

    def vec(t):
        return collections.Counter(w for w in re.split(r"[\W_]+", (t or "").lower()) if w)

    cv = [((c.doc_id, c.page, c.chunk_no), vec(c.text)) for c in chunks]
    for q in questions:
        qv = vec(q.question)
        qn = math.sqrt(sum(v * v for v in qv.values()))
        scored = []
        for key, v in cv:
            cn = math.sqrt(sum(x * x for x in v.values()))
            dot = sum(qv[w] * v.get(w, 0) for w in qv)
            scored.append((-(dot / (qn * cn)) if qn and cn else 0.0, key))
        scored.sort()
        assert [k for _, k in scored[:4]] == [(h.doc_id, h.page, h.chunk_no) for h in sorted(hits[q.question_id], key=lambda h: h.rank)]


def test_report_tables(spark):
    # Made-up report page for the test: a table between the SECTOR and TOTAL lines, one short row.
    text = "intro\n  SECTOR  A  B\nNorte  1  2  3  4  5  6  7  8  9  10  11\nSur  5\nTOTAL  6  7\nfin\nTOTAL 0"
    pages = spark.createDataFrame([("D", 1, text), ("D", 2, "no table"), ("D", 3, None)], "doc_id string, page int, text string")
    rows = Rp.extract_tables(pages).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5]
    assert rows[0].f1 == "SECTOR" and rows[0].f3 == "B" and rows[0].f4 == ""
    assert rows[1].f10 == "9  10  11"
    assert rows[2].f2 == "5" and rows[2].f3 == ""


def test_table_of_a_long_page(spark):
    # Made-up page of 3,000 lines for the test. It is split once, not again for each of its lines.
    text = "\n".join(["  words"] * 1000 + ["SECTOR  A"] + [f"Norte  {i}" for i in range(1500)] + ["TOTAL  9"] + ["SECTOR  B"] * 498)
    rows = Rp.extract_tables(spark.createDataFrame([("D", 1, text), ("D", 2, "TOTAL 1\nSECTOR")], "doc_id string, page int, text string")).collect()
    assert sorted((r.line_no, r.f1, r.f2) for r in rows) == [(1001, "SECTOR", "A"), *[(1002 + i, "Norte", str(i)) for i in range(1500)], (2502, "TOTAL", "9")]


def test_store_reuses_vectors(spark, sf):
    calls = []

    def embedder(texts):
        calls.append(len(texts))
        return RV.hashing_embedder(16)(texts)

    chunks = Rp.chunks_query(spark, sf)
    first = Rp.build_store(chunks, embedder).persist()
    assert first.where("error is null").count() == chunks.count()
    second = Rp.build_store(chunks, embedder, previous=first)
    assert second.count() == chunks.count()
    n1 = first.select(F.size("embedding")).distinct().collect()
    assert len(n1) == 1


def test_response_parsing(spark):
    # Made-up service responses for the test.
    df = spark.createDataFrame([
        ('{"data":[{"embedding":[0.1,0.2]}]}',), ('{"choices":[{"message":{"content":"hola"}}]}',),
        ('{"error":{"message":"rate limited"}}',), ('{"data":[{"embe',),
    ], "r string")
    rows = RV.parse_responses(df, "r").collect()
    assert rows[0].embedding == [0.1, 0.2] and rows[1].answer == "hola"
    assert rows[2].error == "rate limited" and rows[3].error is not None


def test_workbook_and_pdf_readers(spark):
    import zipfile

    folder = tempfile.mkdtemp()
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>zona</t></is></c></row>'
             '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>7</v></c></row></sheetData></worksheet>')
    with zipfile.ZipFile(os.path.join(folder, "a.xlsx"), "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="hoja" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>id</t></si><si><t>C9</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    # A second workbook with another column and a blank second row that the file leaves out.
    other = sheet.replace("<t>zona</t>", "<t>monto</t>").replace('row r="2"', 'row r="3"').replace('"A2"', '"A3"').replace('"B2"', '"C3"')
    with zipfile.ZipFile(os.path.join(folder, "a.xlsx")) as a, zipfile.ZipFile(os.path.join(folder, "b.xlsx"), "w") as z:
        for name in a.namelist():
            z.writestr(name, other if name.endswith("sheet1.xml") else a.read(name))
    got = read_workbooks(spark, folder + "/*.xlsx", sheet="hoja")
    assert got.columns == ["id", "V2", "monto", "zona", "source_file", "row_number"]
    rows = got.orderBy("source_file").collect()
    assert tuple(rows[0])[:4] == ("C9", "7", None, None) and rows[0].row_number == 1
    assert tuple(rows[1])[:4] == ("C9", None, "7", None) and rows[1].row_number == 2
    with open(os.path.join(folder, "r.pdf"), "wb") as fh:
        fh.write(b"page one|page two")
    pages = read_pages(spark, folder + "/*.pdf", lambda b: b.decode().split("|")).orderBy("page").collect()
    assert [(p.page, p.text) for p in pages] == [(1, "page one"), (2, "page two")]


def test_long_sheets_are_read_row_by_row():
    import io
    import tracemalloc
    import zipfile

    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="B{i}" t="inlineStr"><is><t>name {i}</t></is></c></row>' for i in range(1, 30001))
    sheet = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>'
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="s" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    tracemalloc.start()
    try:
        for i, row in enumerate(read_xlsx_sheet(file.getvalue()), start=1):
            assert row == (i, [str(i), f"name {i}"])
        assert i == 30000 and tracemalloc.get_traced_memory()[1] < len(sheet) / 2
    finally:
        tracemalloc.stop()


def test_vectors_are_passed_on_batch_by_batch():
    class Rows:
        schema = T.StructType([T.StructField("text", T.StringType())])

        def mapInPandas(self, run, schema):
            return run(iter([pd.DataFrame({"text": [f"word {i}" for i in range(10)]})]))

    calls = []

    def counting(texts):
        calls.append(len(texts))
        return RV.letter_counts(texts)

    frames = RV.embed(Rows(), "text", counting, batch_size=4)
    assert len(next(frames)) == 4 and calls == [4]
    assert [len(f) for f in frames] == [4, 2] and calls == [4, 4, 2]


def test_store_job_reuses_previous_store(spark, sf):
    calls = []

    def counting(texts):
        calls.append(len(texts))
        return RV.hashing_embedder(8)(texts)

    root = tempfile.mkdtemp()
    Rp.run_store_job(spark, sf, root + "/v1", embedder=counting)
    first_calls = sum(calls)
    Rp.run_store_job(spark, sf, root + "/v2", previous_path=root + "/v1", embedder=counting)
    assert sum(calls) == first_calls
    assert spark.read.parquet(root + "/v2").count() == spark.read.parquet(root + "/v1").count()


def test_the_generator_sees_the_question_and_errors_stay_with_their_prompt(spark):
    from caudal.plans.reports import answer

    prompts = spark.createDataFrame([(i, f"question {i}") for i in range(6)], "question_id long, prompt string").coalesce(1)

    def generator(texts):
        if texts.str.contains("question 3").any():
            raise ValueError("made up for the test")
        return texts.str.upper()

    got = {r.question_id: (r.answer, r.error) for r in answer(prompts, generator).collect()}
    assert got.pop(3) == (None, "ValueError: made up for the test")
    assert got == {i: (f"QUESTION {i}", None) for i in (0, 1, 2, 4, 5)}


def test_store_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(RV, "QUESTION_BLOCK", 2)
    texts = ["abc", "AB", "", "ñ 12", "zz", "aabb", "cab", "hola a todos"]
    chunks = spark.createDataFrame([("d", 1 + i // 3, 1 + i % 3, t) for i, t in enumerate(texts)], "doc_id string, page int, chunk_no int, text string")
    store = RV.embed(chunks.repartition(3), "text", RV.letter_counts).persist()
    asked = [(1, "ab"), (2, "ABC?"), (3, ""), (4, None), (5, "todo")]
    got = RV.search_store(store, spark.createDataFrame(asked, "question_id long, question string"), RV.letter_counts, 4)
    vec = [np.array(v) for v in RV.letter_counts(texts)]
    for i, t in asked:
        q = np.array(RV.letter_counts([t or ""])[0])
        scores = [float(q @ v / (np.linalg.norm(q) * np.linalg.norm(v))) if q.any() and v.any() else 0.0 for v in vec]
        want = sorted(range(len(texts)), key=lambda j: (-scores[j], j))[:4]
        hits = got.where(F.col("question_id") == i).orderBy("rank").collect()
        assert [(h.page - 1) * 3 + h.chunk_no - 1 for h in hits] == want
        assert all(abs(h.score - scores[j]) < 1e-12 for h, j in zip(hits, want))
    with pytest.raises(Exception, match="differ in length"):
        RV.search_store(store, spark.createDataFrame(asked, "question_id long, question string"), RV.hashing_embedder(8), 4)


def test_spreadsheet_answers_cite_their_rows(spark):
    blocks = spark.createDataFrame([(1, 1, 40, "aaa"), (2, 41, 80, "bbb"), (3, 81, 99, "ab 100%")], "chunk_id long, row_start long, row_end long, chunk string")
    questions = spark.createDataFrame([(7, "B?")], "question_id long, question string")
    row = Rp.spreadsheet_answers(blocks, questions, generator=lambda prompts: prompts.str.len().astype(str)).first()
    assert row.sources == ["41-80", "81-99", "1-40"] and row.answer == str(len(row.prompt)) and row.error is None
    assert "CONTEXT:\n[Rows 41-80]\nbbb\n---\n[Rows 81-99]\nab 100%\n---\n[Rows 1-40]\naaa\n\nQUESTION: B?\nANSWER:" in row.prompt

"""Job entry points: arguments, schema checks, snapshots and raw text inputs."""

import os
from collections import Counter

import pytest

from termcoder.plans import coding, feed, lexicon
from termcoder.sources.sinks import TableExistsError, read_back
from termcoder.sources.tables import MissingColumnError

# Patient rows, dictionary rows, lexicon lines and feed lines here are made up for the test.
PATIENTS = [("M1", "Aspirin,codeine", "x"), ("M2", " aspirin", "y"), (None, None, "z")]
DICTIONARY = [("aspirin", "C1", "RXNORM"), ("CODEINE", "C2", None)]


@pytest.fixture()
def stored(spark, tmp_dir):
    p = os.path.join(tmp_dir, "patients")
    d = os.path.join(tmp_dir, "dictionary")
    spark.createDataFrame(PATIENTS, "mrn string, allergies string, other string").write.parquet(p)
    spark.createDataFrame(DICTIONARY, "term string, concept_id string, vocabulary string").write.parquet(d)
    return p, d


def test_code_records_writes_snapshot_and_refuses_rerun(spark, stored, tmp_dir):
    p, d = stored
    base = os.path.join(tmp_dir, "coded")
    name = coding.code_records(spark, p, d, base, 1700000000)
    assert name == base + "_1700000000"
    assert Counter(tuple(r) for r in read_back(spark, name).collect()) == Counter(
        {("M1", "C1"): 1, ("M1", "C2"): 1})
    with pytest.raises(TableExistsError):
        coding.code_records(spark, p, d, base, 1700000000)
    first = coding.code_records(spark, p, d, base, 1700000001, match="first")
    assert read_back(spark, first).count() == 2


def test_code_records_requires_every_argument(spark, stored):
    p, d = stored
    for args in [(None, d, "b", 1), (p, "", "b", 1), (p, d, "", 1), (p, d, "b", None)]:
        with pytest.raises(ValueError):
            coding.code_records(spark, *args)


def test_code_records_fails_on_missing_column(spark, tmp_dir):
    p = os.path.join(tmp_dir, "bad_patients")
    spark.createDataFrame([("M1",)], "mrn string").write.parquet(p)
    d = os.path.join(tmp_dir, "bad_dictionary")
    spark.createDataFrame([("a", "C1")], "term string, concept_id string").write.parquet(d)
    with pytest.raises(MissingColumnError):
        coding.code_records(spark, p, d, os.path.join(tmp_dir, "out"), 1)
    assert not os.path.exists(os.path.join(tmp_dir, "out_1"))


def test_build_lexicon_from_raw_text(spark, tmp_dir):
    src = os.path.join(tmp_dir, "lexicon.tsv")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("entry_id\tdrug_name\tconcept\tmisspellings\tstreet\tbrands\n")
        fh.write('1\t"aspirin"\t\tasprin,Aspirin\tbaby_aspirin\t-\n')
        fh.write("2\tshort\n")
        fh.write("\n")
    out = os.path.join(tmp_dir, "drugs")
    lexicon.build_lexicon(spark, src, out, quarantine=out + "_rejected")
    with pytest.raises(Exception, match="cells"):
        lexicon.build_lexicon(spark, src, out)  # nowhere to put the short line
    names = Counter(r[0] for r in read_back(spark, out).collect())
    # Quotes are kept, header cells are data, '_' and '-' block.
    assert names == Counter({n: 1 for n in ['"aspirin"', "asprin", "Aspirin", "misspellings",
                                            "street", "brands"]})
    assert [tuple(r) for r in read_back(spark, out + "_rejected").collect()] == [("2\tshort", 2)]


def test_load_allergy_feed_from_raw_text(spark, tmp_dir):
    src = os.path.join(tmp_dir, "feed.txt")
    with open(src, "w", encoding="utf-8", newline="") as fh:
        fh.write("MRN|ALLERGIES\nM123|aspirin, codeine\r\nm1|x\nM2||y\nM3|\n   \n")
    out = os.path.join(tmp_dir, "records")
    feed.load_allergy_feed(spark, src, out, out + "_quarantine")
    assert [tuple(r) for r in read_back(spark, out).collect()] == [("M123", "aspirin, codeine")]
    reasons = Counter(r["reason"] for r in read_back(spark, out + "_quarantine").collect())
    assert reasons == Counter({"bad_mrn": 2, "separator": 1, "empty_allergies": 1, "blank": 1})

"""Operators on executors that have no installed copy of the library."""

import os
import subprocess
import sys
import tempfile

import keyfold

CODE = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()

def found(batches):
    for batch in batches:
        try:
            import keyfold
            yield batch
        except ImportError:
            pass

assert spark.range(3).mapInPandas(found, "id long").count() == 0
sys.path.insert(0, {root!r})
from pyspark.sql import functions as F
from keyfold.llm import conversations, decontaminate, language, licenses, negatives, quality, repeats, search, simhash, url_rules, vectors
docs = spark.createDataFrame([(k, t + "." * k, l, k % 2) for k, (t, l) in enumerate([("the cat of and is", "en"), ("der und die ist", "de")] * 20)], "doc_id long, text string, lang string, quality int")
rows = spark.createDataFrame([(k, [1.0 + k, 2.0, float(k % 3)], k % 2) for k in range(30)], "vec_id long, embedding array<double>, label int")
talk = spark.createDataFrame([(k % 5, k, "user", "Hi.") for k in range(20)], "conv_id long, turn long, role string, text string")
results = dict(
    languages=language.identify_languages(docs, language.fit_language_model(docs)),
    quality=quality.score_quality(docs, quality.fit_quality_model(docs, docs)),
    urls=url_rules.judge_urls(docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.org/x").alias("url")), ["org/"], []),
    leaks=decontaminate.find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    licences=licenses.scan_licenses(docs),
    copies=simhash.drop_near_copies(docs, 2, 3),
    repeats=repeats.remove_repeats(docs, 30),
    links=vectors.link_vectors(rows),
    best=search.top_products(rows, rows, 3, 256),
    negatives=negatives.hard_negatives(rows, rows, 2, 2, (1, 99), 256),
    talk=conversations.message_digests(conversations.repair_conversations(talk)[1]),
)
print({{name: result.count() for name, result in results.items()}})
assert all(result.count() for result in results.values())
"""


def test_operators_run_where_only_the_driver_has_the_library():
    root = os.path.dirname(os.path.dirname(os.path.abspath(keyfold.__file__)))
    code = CODE.format(root=root)
    own = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"} | {"PYSPARK_PYTHON": sys.executable}
    run = subprocess.run([sys.executable, "-c", code], cwd=tempfile.mkdtemp(prefix="keyfold-test-"), env=own, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-3000:]

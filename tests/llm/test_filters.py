"""Toxicity, quality, benchmark and license filters on small tables and held-out rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np

from tessera.llm.decontamination import with_benchmark_matches
from tessera.llm.licenses import HEADERS, with_license_notices
from tessera.llm.perplexity import judged_documents, kneser_ney, with_quality
from tessera.llm.toxicity import fit_toxicity, scored_documents, training_texts, with_toxicity
from tessera.sources.tables import read_table


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = scored_documents(spark, folder).filter("held_out").join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    toxic, clean = scored[scored.toxic == 1], scored[scored.toxic == 0]
    assert toxic.predicted.mean() > 0.75 and clean.predicted.mean() < 0.02
    assert scored.score.between(0, 1).all()


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "", 0.5), (2, None, 0.5), (3, "a" * 2_000_000, 0.5), (None, "b", 0.5)],
                                 "doc_id long, text string, label double")
    none = spark.createDataFrame([], "doc_id long, label int")
    one = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, label int")
    for labels, low in ((none, True), (one, False)):
        scores = [r["score"] for r in with_toxicity(docs, fit_toxicity(training_texts(docs, labels))).collect()]
        assert len(scores) == 4 and all((s < 0.5) == low for s in scores)


def test_benchmark_items_are_found(spark):
    item = " ".join(f"w{k}q{k % 7}" for k in range(50))
    long_item = " ".join(f"v{k}" for k in range(500))
    items = spark.createDataFrame([(1, item), (2, long_item), (3, None), (4, ""), (5, "one two"), (None, item)],
                                  "item_id long, text string")
    filler = "plain words around it that say little " * 40
    docs = spark.createDataFrame([
        (1, filler + item.upper() + " " + filler), (2, filler + long_item), (3, filler), (4, None), (5, ""),
        (6, item[:len(item) // 2] + " " + filler), (7, filler + item + " " + long_item), (8, "One\ttwo")], "doc_id long, text string")
    for per_index in (1, 1000):
        found = {r["doc_id"]: sorted(m["item_id"] for m in r["benchmark_matches"])
                 for r in with_benchmark_matches(docs, items, items_per_index=per_index).collect()}
        assert found == {1: [1], 2: [2], 3: [], 4: [], 5: [], 6: [], 7: [1, 2], 8: [5]}


def test_license_notices(spark):
    texts = {1: "Some prose.\nReleased under the MIT License.\nMore.", 2: "Prose. Licensed under CC BY-NC 4.0.", 3: None, 4: "",
             5: "He lost his licence to drive in May.", 6: "Licensed under the Apache License, Version 2.0.\n\nThis work is "
             "licensed under the GNU General Public License, version 3.", 7: "Licensed under the Apache Licence, Version 2.0"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: [(n["license"], n["position"]) for n in r["notices"]] for r in with_license_notices(docs).collect()}
    assert found == {1: [("MIT", 12)], 2: [("CC-BY-NC-4.0", 7)], 3: [], 4: [], 5: [],
                     6: [("Apache-2.0", 0), ("GPL-3.0", 49)], 7: [("Apache-2.0", 0)]}


def test_license_notice_late_in_a_long_line(spark):
    prose = "Some prose without any end " * 20 + "here. "
    docs = spark.createDataFrame([(prose + "Released under the MIT License.",)], "text string")
    assert [(n["license"], n["position"]) for n in with_license_notices(docs).first()["notices"]] == [("MIT", len(prose))]


def test_several_license_notices_in_one_line(spark):
    first, prose = "Released under the MIT License. ", "Much more prose follows here. " * 100
    text = first + "Licensed under CC BY 4.0. " + prose + "Licensed under the Apache License, Version 2.0."
    found = with_license_notices(spark.createDataFrame([(text,)], "text string")).first()["notices"]
    assert [(n["license"], n["position"]) for n in found] == [
        ("MIT", 0), ("CC-BY-4.0", len(first)), ("Apache-2.0", text.index("Licensed under the Apache"))]


def test_words_that_tell_licenses_apart_decide(spark):
    program = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
               "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your "
               "option) any later version.")
    conditions = HEADERS["BSD-2-Clause"][0].replace("[", "").replace("]", "")
    expected = {
        "Released under the ISC License.": ["ISC"],
        "Released under the Proprietary License.": ["unknown"],
        "Released under the BSD 2-Clause License.": ["BSD-2-Clause"],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
        "Licensed under CC BY-SA 2.5.": ["unknown"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "Licensed under the Apache License, Version 1.1.": ["unknown"],
        program: ["GPL-3.0"],
        program.replace("version 3", "version 2"): ["GPL-2.0"],
        "The code, by J. Doe, is distributed under the terms of the MIT License, its data under others.": ["MIT"],
        conditions: ["BSD-2-Clause"],
        conditions + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.": ["BSD-3-Clause"],
        "Released under the MIT License and licensed under CC BY 4.0.": ["MIT", "CC-BY-4.0"],
        "She was licensed under state law. The report was released under the new rules of 2.0.": [],
    }
    docs = spark.createDataFrame([(text,) for text in expected], "text string")
    assert {r.text: [n.license for n in r.notices] for r in with_license_notices(docs).collect()} == expected


def test_licenses_of_the_callers_own(spark):
    templates = {"House-1": ["Covered by the [House Terms 1]."], "House-2": ["Covered by the [House Terms 2]."]}
    docs = spark.createDataFrame([("x. Covered by the House Terms 2.",), ("Covered by the House Terms 3",)], "text string")
    found = with_license_notices(docs, templates=templates).collect()
    assert [[(n.license, n.missing) for n in r.notices] for r in found] == [[("House-2", [])], [("unknown", ["1"])]]


def test_model_probabilities_sum_to_one():
    counts = np.random.default_rng(0).poisson(0.05, (32,) * 4) * np.random.default_rng(1).integers(1, 9, (32,) * 4)
    assert np.allclose(np.exp(kneser_ney(counts)).sum(axis=-1), 1)
    assert np.allclose(np.exp(kneser_ney(np.zeros((32,) * 4, dtype=int))), 1 / 32)


def test_quality_keeps_trusted_texts_and_drops_noise(spark, sf):
    judged = judged_documents(spark, sf).join(read_table(spark, sf, "labels"), "doc_id").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.97 and judged[judged.quality == 0].kept.mean() < 0.4
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (None, "abc", "xx")], "doc_id long, text string, lang string")
    odd = with_quality(docs, spark.createDataFrame([], "doc_id long"))
    assert [r["kept"] for r in odd.collect()] == [True] * 3


def test_words_are_judged_by_the_words_before_them(spark):
    order = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("r", "s", "t", "v", "p")]
    trusted = {i: " ".join((order * 3)[i:i + 20 + i % 7]) for i in range(30)}
    shuffled = random.Random(5).sample(order, len(order))
    texts = trusted | {100: " ".join(order), 101: " ".join(shuffled), 102: " \n"}
    docs = spark.createDataFrame([(i, t, "xx") for i, t in texts.items()], "doc_id long, text string, lang string")
    judged = {r.doc_id: r for r in with_quality(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id long")).collect()}

    pairs = {i: Counter(zip(["", *t.split()], [*t.split(), ""])) for i, t in texts.items() if t.split()}
    count = sum((pairs[i] for i in trusted), Counter())
    times, followers, leaders = Counter(), Counter(v for v, _ in count), Counter(w for _, w in count)
    for (v, _), n in count.items():
        times[v] += n
    for i, own in pairs.items():
        total = 0.0
        for (v, w), n in own.items():
            others = count[v, w] - (n if i in trusted else 0)
            share = (leaders[w] + 1) / (len(count) + len(order) + 2)
            total += n * math.log(max(others - 0.75, 0) / times[v] + 0.75 * followers[v] / times[v] * share)
        assert math.isclose(judged[i].perplexity, math.exp(-total / sum(own.values())), rel_tol=1e-5)
    assert judged[100].kept and not judged[101].kept and judged[102].kept and judged[102].perplexity is None


def test_unknown_words_are_spelled(spark):
    prose = [f"the {a} and the {b} were there" for a in ("cat", "dog", "hen") for b in ("cow", "pig", "fox")]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate([*prose, "the hog and the cog were there", "the xqz and the zzq were there"])],
                                 "doc_id long, text string, lang string")
    judged = {r.doc_id: r.perplexity for r in with_quality(docs, spark.range(len(prose)).toDF("doc_id")).collect()}
    assert judged[len(prose)] < judged[len(prose) + 1]

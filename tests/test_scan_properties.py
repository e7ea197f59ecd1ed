"""Property test: the scan agrees with Python's strict parser on generated lines."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute
from vellum.sources import stage

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20),
                    st.floats(allow_nan=False, allow_infinity=False),
                    st.text(alphabet=st.sampled_from('ab{}[]"\\é ,:\t'), max_size=6))
values = st.recursive(scalars, lambda children: st.one_of(
    st.lists(children, max_size=3),
    st.dictionaries(st.text(alphabet="abk{]", max_size=3), children, max_size=3)),
    max_leaves=8)
suffixes = st.sampled_from(["", "", "", " ", "}", "]", " {}", ",1", " x", "\r", '"', "]]",
                            ' {"a": 1}', "﻿"])
prefixes = st.sampled_from(["", "", "﻿", " ", "\t", "\xa0"])


@st.composite
def lines(draw):
    text = json.dumps(draw(values), ensure_ascii=draw(st.booleans()))
    return draw(prefixes) + text + draw(suffixes)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=60, max_size=60))
def test_scan_agrees_with_python(spark, generated):
    rows = [(1, i, body) for i, body in enumerate(generated)]
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, body string")
    got = {r.line_no: (r.status, r.text if r.status == "good" else None)
           for r in stage.scan_lines(df).collect()}
    for i, body in enumerate(generated):
        assert got[i] == brute.classify(body), body

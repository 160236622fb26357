"""Property tests: the column expressions agree with plain-Python statements of the same rules."""

from __future__ import annotations

import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.cleaning import currency_label, money_amount
from salesmart.functions.lists import distinct_token_count, list_tokens, token_key, token_value

# Texts shaped like the export's amounts and lists, with junk mixed in (made up for the test).
AMOUNT_CHARS = st.sampled_from(list("0123456789,. $USDR-ab"))
amount_texts = st.lists(st.text(AMOUNT_CHARS, max_size=14), min_size=1, max_size=40)
LIST_ITEMS = st.sampled_from(["Pizza", " pizza", "Sushi", "Chef's", "", "Café", "a b"])
list_texts = st.lists(
    st.lists(LIST_ITEMS, max_size=6).map(lambda xs: "[" + ", ".join(f"'{x}'" for x in xs) + "]"),
    min_size=1,
    max_size=30,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_money(text: str):
    digits = re.sub(r"[^0-9,]", "", text).replace(",", ".")
    try:
        value = Decimal(digits)
    except InvalidOperation:
        return None
    if not digits or digits.count(".") > 1 or digits in (".",):
        return None
    rounded = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return rounded if len(str(int(rounded))) <= 16 else None


@SETTINGS
@given(amount_texts)
def test_money_amount_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [tuple(r) for r in df.select(money_amount("x"), currency_label("x")).collect()]
    want = [(py_money(t), re.sub(r"[0-9,]", "", t).strip(" ")) for t in texts]
    assert got == want


@SETTINGS
@given(list_texts)
def test_list_tokens_match_python(spark, texts):
    df = spark.createDataFrame([("L1", t) for t in texts], "lead_id string, x string")
    counts = [r[0] for r in df.select(distinct_token_count("x")).collect()]
    assert counts == [len(set(re.sub(r"[\[\]']", "", t).split(","))) for t in texts]
    rows = df.select("lead_id", F.explode(list_tokens("x")).alias("tok")).select(
        token_key("lead_id", "tok"), token_value("tok")
    ).collect()
    want = []
    for t in texts:
        for tok in t.split(","):
            value = re.sub(r"[\[\]']", "", tok).strip(" ")
            want.append((hashlib.sha256(("L1" + tok.strip(" ")).encode()).hexdigest(), value or None))
    assert [tuple(r) for r in rows] == want

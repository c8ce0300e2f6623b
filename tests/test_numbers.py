import math
import random
import re
from decimal import Decimal

from ratewood.functions.numbers import parse_bigint, parse_double, parse_plain_integer
from ratewood.workspace import create_local_df

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
EDGE_CASES = [
    *("1.0", "1e+05", " 7 ", "+3", "-0", "1.", ".5e1", "100000e-5", "0e999999", "007"),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
    *("9.223372036854775807e18", "9007199254740993.0", "1." + "0" * 60, "0" * 60 + "1"),
    *(
        "1." + "0" * 60 + "1",
        "1e-400",
        "1e999",
        "1e2147483647",
        "1.5",
        "1e",
        ".",
        "+",
        "1,5",
    ),
    *(
        "Infinity",
        "NaN",
        "1f",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "1 2",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "",
    ),
]


def parse_exact(text):
    if not NUMBER_PATTERN.fullmatch(text) or not math.isfinite(float(text)):
        return None, None, None
    value = Decimal(text)
    bigint = (
        int(value)
        if value == value.to_integral_value() and -(2**63) <= value < 2**63
        else None
    )
    return float(text), bigint, None if re.search("[.eE]", text) else bigint


def test_parsers_match_exact_arithmetic(spark):
    rng = random.Random(0)
    # Fuzz with random strings of the characters used in numeric literals.
    texts = [
        "".join(rng.choices("0001159.e+- ", k=rng.randint(1, 7))) for _ in range(5000)
    ]
    df = create_local_df(spark, [(text,) for text in EDGE_CASES + texts], "text string")
    parsed_cols = [
        parse(df.text) for parse in (parse_double, parse_bigint, parse_plain_integer)
    ]
    for text, *parsed in df.select("text", *parsed_cols).collect():
        assert tuple(parsed) == parse_exact(text), text

"""Secrets that span lines or are very long. All keys and tokens are made up for the tests."""

import random
import string

import pytest
from pyspark.sql import functions as F

from forgepulse.llm import secret_scan

BASE64 = string.ascii_letters + string.digits + "+/"
KEY_LINES = ["".join(random.Random(i).choices(BASE64, k=64)) for i in range(2000)] + ["Ab3dE5g="]
BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
HEADER = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n"


def cleaned(spark, text):
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    return found.select(secret_scan.redact(F.col("text"), F.col("secret_spans"))).first()[0]


@pytest.mark.parametrize("key", [
    "\n".join([BEGIN, *KEY_LINES, END]),
    "\r\n".join([BEGIN, *KEY_LINES[-5:], END]),
    "\\n".join([BEGIN, *KEY_LINES[-5:], END]),
    f"{BEGIN}\n{HEADER}" + "\n".join([*KEY_LINES[-5:], END]),
    "\n".join([BEGIN, *KEY_LINES]),
    "\n-".join([BEGIN, *KEY_LINES[-5:], END]),
    f"{BEGIN}\n{HEADER}" + "\n".join(KEY_LINES[-5:]),
    BEGIN])
def test_whole_private_keys_are_redacted(spark, key):
    assert cleaned(spark, f"before\n{key}\nafter the key") == "before\n[secret]\nafter the key"


def test_long_tokens_are_redacted_to_their_end(spark):
    part = "aB3_" * 2000
    for token in (f"eyJ{part}.eyJ{part}.{part}", f"xoxb-{'1a-B' * 200}", f"ghp_{'aB3x' * 200}"):
        assert cleaned(spark, f"see {token} here") == "see [secret] here"

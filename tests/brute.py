"""Plain-Python versions of the jobs, row by row, to check the Spark jobs against."""

from collections import Counter

import pyarrow.parquet as pq

from keyledger.functions import javaser

USER_CLASS = "net.sample.accounts.User"
USER_UID = 0x5A17C3E29B04D1F6


def rows(folder, name):
    return pq.read_table("%s/%s.parquet" % (folder, name)).to_pylist()


def key_text(key):
    return None if key is None else bytes(key).decode("utf-8", "replace")


def fold(ch):
    """Per-character case fold: lower-case of the upper-case, each kept only as a single character."""
    up = ch.upper()
    up = up if len(up) == 1 else ch
    low = up.lower()
    return low if len(low) == 1 else low[0] if up == "İ" else up


def equals_ignore_case(name, literal):
    if name is None or len(name) != len(literal):
        return False
    return all(a == b or fold(a) == fold(b) for a, b in zip(name, literal))


def decoded_user_rows(folder):
    out = []
    for r in rows(folder, "topic_log"):
        if r["topic"] != "user":
            continue
        status, id_, name = javaser.decode_user(r["value"], USER_CLASS, USER_UID)
        out.append(dict(r, key_text=key_text(r["key"]), status=status, id=id_, name=name))
    return out


def first_rule(name, rules):
    for rule in sorted(rules, key=lambda x: x["rule_no"]):
        if rule["match_name"] is None or equals_ignore_case(name, rule["match_name"]):
            return rule
    return None


def count(values):
    return Counter(v for v in values if v is not None)

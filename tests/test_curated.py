"""Curated tickets against a plain reading of the same records. The records are made up for the test."""

import datetime as dt
import json
import unicodedata

from pyspark.sql import functions as F

from streamledger.functions.tickets import KNOWN_TYPES
from streamledger.functions.unicode_forms import folded
from streamledger.plans.curated import curate, curated_tickets, rejected
from streamledger.sources.tables import read_table

ENVELOPE = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def plain(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").lower().strip()


def test_folded_texts(spark):
    texts = ["", " 　x ", "PROBLÈME", "Problème", "Keĺvin", "ẬṨ", "İstanbul", "a  b", "e ́", "Ωmega ά", "𑂚", "ß", " q "]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", folded(F.col("t")).alias("f")).collect()
    assert {r.t: r.f for r in rows} == {**{t: plain(t) for t in texts}, None: None}


def test_first_record_and_repaired_label(spark):
    at = lambda s: dt.datetime(2026, 3, 1, 10, 0, s, tzinfo=dt.timezone.utc)
    ticket = lambda i, label, **more: json.dumps({"ticket_id": i, "client_id": 5, "type": label, **more}).encode()
    rows = [
        ("client_tickets", 0, 9, at(3), None, ticket("a", "Connexion")),
        ("client_tickets", 1, 4, at(2), None, ticket("a", " panne materielle ", priority="Haute")),
        ("client_tickets", 1, 4, at(2), None, ticket("a", " panne materielle ", priority="Haute")),
        ("client_tickets", 1, 5, at(2), None, ticket("a", "Facturation")),
        ("client_tickets", 0, 1, at(1), None, ticket("b", "DEMANDE INFO")),
        ("client_tickets", 0, 2, at(1), None, ticket("c", "Autre ")),
        ("client_tickets", 0, 3, at(1), None, ticket("d", None)),
        ("client_tickets", 0, 4, at(1), None, ticket("", "Connexion")),
        ("client_tickets", 0, 5, at(1), b"5", ticket(None, "Connexion")),
        ("client_tickets", 0, 6, at(1), None, None),
        ("other", 0, 1, at(0), None, ticket("a", "Connexion")),
    ]
    messages = spark.createDataFrame(rows, ENVELOPE)
    got = {r.ticket_id: (r.created_at.astimezone(dt.timezone.utc).second, r.type, r.priority, r.support_team, r.rerouted) for r in curate(messages).collect()}
    assert got == {
        "a": (2, "Panne Matérielle", "Haute", "Support Technique", True),
        "b": (1, "Demande Info", None, "Support Clientèle", False),
        "c": (1, "Autre ", None, "Support Clientèle", False),
        "d": (1, None, None, "Support Clientèle", False),
        "": (1, "Connexion", None, "Support Réseau", False),
    }
    assert sorted(r.offset for r in rejected(messages).collect()) == [5, 6]


def test_whole_topic(spark, odd, small):
    for tables in (odd, small):
        best = {}
        for r in read_table(spark, tables, "ticket_messages").where("topic = 'client_tickets'").selectExpr(
            "from_json(cast(value AS string), 'ticket_id string, type string') AS t", "timestamp", "partition", "offset"
        ).collect():
            if r.t is not None and r.t.ticket_id is not None:
                new = (r.timestamp, r.partition, r.offset, r.t.type)
                best[r.t.ticket_id] = min(best.get(r.t.ticket_id, new), new, key=lambda x: x[:3])
        known = {plain(t): t for t in KNOWN_TYPES}
        expected = {i: (at, label if label is None else known.get(plain(label), label)) for i, (at, _, _, label) in best.items()}
        assert {r.ticket_id: (r.created_at, r.type) for r in curated_tickets(spark, tables).collect()} == expected

"""Merchants of made-up descriptions, and the shape of the groups on stored ones."""

from pyspark.sql import functions as F

from ledgerloom.plans import merchants


def found(spark, rows):
    df = spark.createDataFrame(rows, "description string, rows bigint").repartition(4)
    return {r["description"]: r["merchant"] for r in merchants.merchants_of(df).collect()}


def test_numbers_places_and_spelling_join_one_merchant(spark):
    shops = ["CORNER CAFE", "IRON GATE FUEL", "7 STARS", "BLUE INN"]
    rows = [(f"{shop} #{100 + i} {place}", 20) for i, place in enumerate(["SPRINGFIELD", "SAN LUIS", "OAK HILL"]) for shop in shops]
    same = ["CORNER CAFE", "CORNER CAFE SPRINGFIELD IL", "CORNER CAFE SAN LUIS", "CORNER CAFE 99887", "CORNER CAFE SAN LUIS CA", "CORNER CFAE OAK HILL TX", "CORNRE CAFE #5512 OAK HILL", "CORNER CAFES", "CORNER CAFE OAK HILL TX REF X1234"]
    apart = ["CORNER CAFE NOWHERE", "BLUE INK", "BLUE INN 2", "TRANSFER TO SAV ...7797 TRANSACTION#: 30097797", "ACME PAYROLL PPD ID: 3197", "#5 ALONE", "1234"]
    got = found(spark, rows + [(d, 1) for d in same + apart])
    assert {got[d] for d in same} == {"CORNER CAFE"}
    assert {got[d] for d, _ in rows} == set(shops)
    assert [got[d] for d in apart] == ["CORNER CAFE NOWHERE", "BLUE INN", "BLUE INN 2", "TRANSFER TO SAV", "ACME PAYROLL", "#5 ALONE", "1234"]
    assert found(spark, []) == {}


def test_misspellings_of_misspellings_reach_the_right_name(spark):
    rows = [("HARBOR MARKET", 10_000), ("HARBR MARKET", 500), ("HARBR MARKT", 20), ("HARBR MRKT", 1), ("OTHER MARKET", 3)]
    got = found(spark, rows)
    assert {m for d, m in got.items() if d != "OTHER MARKET"} == {"HARBOR MARKET"} and got["OTHER MARKET"] == "OTHER MARKET"


def test_stored_descriptions_come_down_to_few_merchants(spark, sf001):
    rows = merchants.resolve_merchants(spark, sf001).checkpoint()
    stored = merchants.T.raw_postings(spark, sf001).where("trim(description) <> ''")
    assert rows.agg(F.sum("rows")).first()[0] == stored.count()
    assert rows.count() == rows.select("description").distinct().count() > 10 * rows.select("merchant").distinct().count()

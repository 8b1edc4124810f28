"""Stock transfers against serving one store after the other."""

import random
from collections import defaultdict

from dispensary.plans.transfers import stock_transfer_plan

STOCK = "inventory_id string, store_id string, product_id string, quantity_on_hand long, reorder_point long, units_sold_30d long"


def one_by_one(rows, regions):
    """Serves each receiver in turn from each giver in turn."""
    first = {}
    for id, store, product, *numbers in sorted(rows):
        first.setdefault((store, product), numbers)
    needs, spares = defaultdict(list), defaultdict(list)
    for (store, product), (on_hand, point, sold) in first.items():
        if store in regions:
            key = regions[store], product
            if on_hand == 0:
                needs[key].append([sold is None, -(sold or 0), store, point + 1])
            elif on_hand > point + 1:
                spares[key].append([-(on_hand - point - 1), store, on_hand - point - 1])
    moved = {}
    for key, wanting in needs.items():
        givers = sorted(spares[key])
        for *_, receiver, need in sorted(wanting):
            for giver in givers:
                units = min(need, giver[2])
                if units:
                    moved[(*key, giver[1], receiver)] = units
                    need -= units
                    giver[2] -= units
    return moved


def test_plan_equals_serving_one_by_one(spark):
    dice = random.Random(6)
    regions = {f"S{i:02d}": f"R{i % 3}" for i in range(40)}
    rows = [(f"I{store}{product}{copy}", store, f"P{product}", dice.choice([0, 0, 1, 5, 9, 40]), dice.choice([0, 2, 4, 9]),
             dice.choice([None, 0, 3, 3, 8]))
            for store in [*regions, "S99"] for product in range(12) for copy in range(dice.choice([0, 1, 1, 1, 2]))]
    plan = stock_transfer_plan(spark.createDataFrame(rows, STOCK), spark.createDataFrame([*regions.items()], "store_id string, region string"))
    got = {tuple(r[:4]): r.units for r in plan.collect()}
    assert got == one_by_one(rows, regions) and len(got) > 50


def test_last_receiver_gets_only_part(spark):
    rows = [("I1", "A", "P", 0, 4, 9), ("I2", "B", "P", 0, 4, None), ("I3", "C", "P", 10, 1, 0)]
    stores = spark.createDataFrame([(s, "West") for s in "ABC"], "store_id string, region string")
    plan = stock_transfer_plan(spark.createDataFrame(rows, STOCK), stores)
    assert sorted(map(tuple, plan.collect())) == [("West", "P", "C", "A", 5), ("West", "P", "C", "B", 3)]

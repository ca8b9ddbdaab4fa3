"""Linking codes of one practice; all practices are made up."""

import datetime as dt

import numpy as np

from rxflow.plans import recoding


def test_weights_separate_matches_from_chance():
    rng = np.random.default_rng(31)
    same = rng.random(4000) < 0.3
    rate = np.where(same[:, None], [0.95, 0.9, 0.8], [0.02, 0.05, 0.3])
    pairs = np.where(rng.random((4000, 3)) < 0.1, -1, rng.random((4000, 3)) < rate)
    patterns, place, counts = np.unique(pairs, axis=0, return_inverse=True, return_counts=True)
    belief = recoding.learn_weights(patterns, counts.astype(float), np.array([0.02, 0.05, 0.3]))
    assert np.mean((belief[place] > 0.5) == same) > 0.95


def test_only_a_later_code_with_the_same_details_is_linked(spark):
    def rows(code, months, name, address, postcode):
        return [(code, dt.date(2020, m, 1), name, address, None, postcode, "I1", "P1", "North") for m in months]

    made_up = rows("A1", (1, 2), "High St Surgery", "1 High St", "AA1") + rows("B1", (3, 4), "HIGH ST  surgery ", "1 high st", None)
    made_up += rows("C1", (1, 2, 3, 4), "Mill Lane", "2 Mill Ln", "AA2") + rows("D1", (3, 4), "Park Surgery", "9 Park Rd", "AA3")
    made_up += rows("E1", (1, 2, 3), "Park Surgery", "7 Other Rd", "AA4")
    names = "practice_code string, data_load date, practice_name string, address_1 string, address_2 string, postcode string, icb_code string, pco_code string, regional_office_name string"
    found = recoding.recoded_practices(spark.createDataFrame(made_up, names)).collect()
    assert [(r.old_code, r.new_code) for r in found] == [("A1", "B1")] and 0.5 < found[0].match_probability <= 1
    assert recoding.recoded_practices(spark.createDataFrame([], names)).count() == 0

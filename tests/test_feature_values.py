"""Every column of both feature tables against pandas, on a small made-up log."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from serprank.functions.cleaning import fill_missing, relevance_labels, zero_to_null
from serprank.plans import features
from serprank.sources import logs, tables

Q, D, P, S = features.Q, features.D, features.P, features.S


def made_up_log(rng, searches, labelled):
    rows = []
    for srch in range(1, searches + 1):
        day = pd.Timestamp("2025-12-20") + pd.Timedelta(days=int(rng.integers(200)), seconds=int(rng.integers(86400)))
        search = {Q: srch, "date_time": day.isoformat(), "site_id": int(rng.integers(1, 4)), "visitor_location_country_id": int(rng.integers(1, 3)), D: int(rng.integers(1, 4)),
                  "visitor_hist_starrating": rng.choice([None, 3.4]), "visitor_hist_adr_usd": rng.choice([None, 0.0, 120.5]), "srch_length_of_stay": int(rng.integers(1, 9)),
                  "srch_booking_window": int(rng.integers(0, 60)), "srch_adults_count": 2, "srch_children_count": 1, "srch_room_count": 1, "srch_saturday_night_bool": 1,
                  "random_bool": int(rng.integers(2))}
        for place, prop in enumerate(rng.choice(9 if labelled else 7, size=int(rng.integers(1, 7)), replace=False)):
            row = {P: int(prop) + (0 if labelled else 1), "prop_country_id": int(prop) % 2 + 1, S: int(rng.integers(0, 4)), "prop_review_score": rng.choice([None, 0.0, 3.5, 4.0, 4.5]),
                   "prop_brand_bool": 1, "prop_location_score1": float(rng.integers(0, 40)) / 10, "prop_location_score2": rng.choice([None, 0.1, 0.25, 0.7]),
                   "prop_log_historical_price": rng.choice([0.0, 4.6, 5.1]), "price_usd": rng.choice([0.0, 80.0, 99.5, 150.0, 310.0]), "promotion_flag": 0,
                   "srch_query_affinity_score": rng.choice([None, -20.5, -33.25]), "position": place + 1}
            for i in range(1, 9):
                row |= {f"comp{i}_rate": rng.choice([None, -1, 0, 1]), f"comp{i}_inv": rng.choice([None, -1, 0, 1]), f"comp{i}_rate_percent_diff": None}
            row |= {"click_bool": int(rng.random() < 0.4), "booking_bool": int(rng.random() < 0.2)}
            rows.append(search | row)
    schema = logs.LABELLED_SCHEMA if labelled else logs.UNLABELLED_SCHEMA
    return pd.DataFrame([{c: r.get(c) for c in schema.names} for r in rows], dtype=object), schema


def expected_joined(train, test):
    offset = train[Q].max()
    df = pd.concat([train.assign(is_test=False), test.assign(is_test=True, **{Q: test[Q] + offset})])
    text = df["date_time"]
    df = df.drop(columns=["gross_bookings_usd", "orig_destination_distance", "date_time"]).astype(float).astype({"is_test": bool})
    for c in ("prop_review_score", "prop_log_historical_price", "price_usd", "visitor_hist_adr_usd"):
        df[c] = df[c].replace(0, np.nan)
    df["prop_starrating_w0"] = df[S].replace(0, np.nan)
    booking = pd.to_datetime(text)
    midstay = booking.dt.normalize() + pd.to_timedelta(df["srch_booking_window"] + df["srch_length_of_stay"] // 2, unit="D")
    for name, day in (("booking", booking), ("midstay", midstay)):
        df[f"{name}_week"], df[f"{name}_month"] = day.dt.isocalendar().week, day.dt.month
        df[f"{name}_dayofyear"], df[f"{name}_dayofweek"] = day.dt.dayofyear, day.dt.dayofweek
    df["price_usd"] = np.log(df["price_usd"])
    df["price_hist_logdiff"] = df["price_usd"] - df["prop_log_historical_price"]
    df["visitor_hist_adr_usd_logdiff"] = df["price_usd"] - np.log(df["visitor_hist_adr_usd"])
    df["hist_starrating_diff"] = df["visitor_hist_starrating"] - df[S]
    df["same_country"] = df["prop_country_id"] == df["visitor_location_country_id"]
    for name, key in (("srch_res_count", Q), ("prop_count_per_srch_dest", D), ("srch_dest_count_per_prop", P)):
        df[name] = df.groupby(key)[key].transform("size")
    for spec in features.GROUP_SPECS:
        x, group = df[spec.col], df.groupby(list(spec.keys))[spec.col]
        middle, std = group.transform("median"), group.transform("std")
        values = {"med": middle, "std": std, "d": x - middle, "z": (x - middle) / std.replace(0, np.nan)}
        for t in spec.transforms:
            df[f"{spec.col}_{t}_{'__'.join(spec.keys)}"] = values[t]
    for near, search in features.COMBINED_DEVIATIONS:
        df[near] = df[near] + df[search]
    return df, offset


def expected_final(joined, offset):
    df = joined.copy()
    df["price_usd_rank"] = df.groupby(Q)["price_usd"].rank(method="min")
    rate, inv = (df[[f"comp{i}_{c}" for i in range(1, 9)]].to_numpy() for c in ("rate", "inv"))
    known = ~np.isnan(rate) & ~np.isnan(inv)
    df["comp_known_cnt"] = known.sum(1)
    df["comp_better_worse"] = (known & (rate == -1) & (inv <= 0)).sum(1) - (known & (rate == 1) & (inv >= 0)).sum(1)
    train, test = df[~df.is_test].copy(), df[df.is_test].copy()
    train["length"] = train.groupby(Q)[Q].transform("size")
    ranked = train[train.random_bool == 0]
    for name, keys in (("prop_id", [P]), ("srch_prop_id", [P, D])):
        position = ranked.groupby(keys)["position"]
        found = pd.DataFrame({f"tg_avg_position_{name}": position.mean(), f"tg_std_position_{name}": position.std(), f"log_appearance_count_{name}": np.log(position.size())})
        found = train.groupby(keys)["length"].mean().rename(f"avg_res_len_{name}").to_frame().join(found)
        train, test = train.join(found, on=keys), test.join(found, on=keys)
        shared = train[keys].apply(tuple, axis=1).isin(set(test[keys].apply(tuple, axis=1)))
        train.loc[~shared, [c for c in found if not c.startswith("avg_res_len")]] = np.nan
    return train, test.assign(**{Q: test[Q] - offset})


def assert_equal(got, want, columns):
    got, want = (x.sort_values([Q, P]).reset_index(drop=True) for x in (got, want))
    for c in columns:
        a, b = got[c].astype(float), want[c].astype(float)
        assert np.allclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True), (c, a[~np.isclose(a, b, equal_nan=True)], b[~np.isclose(a, b, equal_nan=True)])


@pytest.fixture(scope="module")
def small_logs(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    folder, frames = tmp_path_factory.mktemp("logs"), []
    for name, searches, labelled in (("search_log", 40, True), ("test_log", 12, False)):
        frame, schema = made_up_log(rng, searches, labelled)
        rows = [tuple(None if pd.isna(v) else float(v) if f.dataType.typeName() == "double" else v for v, f in zip(r, schema, strict=True)) for r in frame.itertuples(index=False)]
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
        frames.append(frame)
    return str(folder), *frames


def test_joined_and_final_features(spark, small_logs):
    folder, train, test = small_logs
    want, offset = expected_joined(train, test)
    final = features.final_features(spark, folder).toPandas()
    joined = features.joined_features(spark, folder).toPandas()
    assert set(joined.columns) == set(want.columns)
    assert_equal(joined, want, joined.columns)
    labelled, unlabelled = expected_final(want, offset)
    assert_equal(final[~final.is_test], labelled, [*features.PREDICTORS, "click_bool", "booking_bool"])
    assert_equal(final[final.is_test], unlabelled, features.PREDICTORS)
    assert labelled["tg_avg_position_prop_id"].isna().any() and labelled["tg_avg_position_prop_id"].notna().any()
    assert (final["prop_srch_dest_id"] % 100_000 < 4).all() and (final["prop_srch_dest_id"] // 100_000 == final[P]).all()


def test_labels_and_unknown_zeros(spark):
    rows = spark.createDataFrame([(0, 0), (1, 0), (1, 1), (0, 1)], "click_bool int, booking_bool int")
    assert [(r.target_cls, r.relevance_score) for r in relevance_labels(rows).collect()] == [(0, 0), (1, 1), (2, 5), (1, 4)]
    zeros = spark.createDataFrame([(0.0, 0, 0.0), (2.5, 3, None)], "price_usd double, prop_starrating int, prop_location_score1 double")
    assert list(map(tuple, zero_to_null(zeros).collect())) == [(None, 0, 0.0, None), (2.5, 3, None, 3)]


def test_missing_values_are_filled_per_column(spark):
    rows = spark.createDataFrame([(None, None, None), (float("nan"), 1, "x"), (0.0, 0, "")], "a double, b int, c string")
    assert list(map(tuple, fill_missing(rows, {"a": -1.0, "b": 7, "other": 1}).collect())) == [(-1.0, 7, None), (-1.0, 1, "x"), (0.0, 0, "")]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_feature_tables_come_back_as_written(spark, tmp_path, fmt):
    made = spark.createDataFrame([(1, 0.1, None), (2, None, "x,\"y\""), (3, 1e-7, "z")], "id long, a double, b string")
    tables.write_features(made, str(tmp_path / "t"), fmt)
    assert sorted(map(tuple, tables.read_features(spark, str(tmp_path / "t"), fmt, made.schema).collect())) == sorted(map(tuple, made.collect()))
    with pytest.raises(Exception, match="(?i)exist"):
        tables.write_features(made, str(tmp_path / "t"), fmt)


def test_encodings_see_no_own_and_no_held_out_search(spark):
    rows = [(q, p, 1, 0, q, "train" if q < 20 else "test") for q in range(30) for p in (1, 2 + q % 3)]
    df = spark.createDataFrame(rows, "srch_id long, prop_id long, srch_destination_id long, random_bool int, position int, split string")
    got = {(r.srch_id, r.prop_id): r.tg_avg_position_prop_id for r in features.encode_out_of_fold(df).collect()}
    assert len(got) == len(rows)
    assert all(got[q, 1] == pytest.approx(sum(range(20)) / 20) for q in range(20, 30))
    # Each training search has a position of its own, and no mean over others contains it: changing it changes nothing for its own fold.
    moved = df.withColumn("position", F.when(F.col("srch_id") == 7, 1000).otherwise(F.col("position")))
    again = {(r.srch_id, r.prop_id): r.tg_avg_position_prop_id for r in features.encode_out_of_fold(moved).collect()}
    assert again[7, 1] == got[7, 1] and again[25, 1] != got[25, 1]


def test_categories_are_ordered_by_their_training_rows(spark):
    rows = [(5, 4, "train"), (5, 0, "train"), (6, 1, "train"), (7, 5, "train"), (6, 100, "test"), (8, 5, "valid")]
    got = features.order_categories(spark.createDataFrame(rows, "site_id int, relevance int, split string"), ["site_id"])
    assert sorted((r.relevance, r.site_id) for r in got.collect() if r.split != "train") == [(5, None), (100, 1)]
    assert sorted((r.relevance, r.site_id) for r in got.collect() if r.split == "train") == [(0, 2), (1, 1), (4, 2), (5, 3)]

"""Traveler identity clusters against a brute-force union-find, including a value shared by
a third of all profiles and a long chain. Profiles are made up for the tests."""

from __future__ import annotations

from bookingflow.operators.identity import traveler_identity_clusters


def brute(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = {}
    for tid, _, passport, email in rows:
        for k in ((("p", passport.strip().upper()) if passport and passport.strip() else None),
                  (("e", email.strip().lower()) if email and email.strip() else None)):
            if k:
                by_key.setdefault(k, []).append(tid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for tid, client, _, _ in rows:
        groups.setdefault(find(tid), []).append((tid, client))
    out = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        cid = min(t for t, _ in members)
        clients = len({c for _, c in members if c is not None})
        for t, _ in members:
            out[t] = (cid, len(members), clients)
    return out


def test_clusters_match_union_find(spark):
    rows = []
    # A chain 1-2-3-...-40 linked alternately by passport and e-mail.
    for i in range(1, 41):
        rows.append((i, i % 3, f"P{(i + 1) // 2}", f"e{i // 2}@x.test"))
    # A hot e-mail shared by 30 profiles, plus singletons and blanks.
    for i in range(100, 130):
        rows.append((i, 7, None, " Hot@X.test "))
    for i in range(200, 210):
        rows.append((i, None, "   ", None if i % 2 else ""))
    df = spark.createDataFrame(rows, "traveler_id bigint, client_id bigint, passport_1_number string, "
                                     "primary_email string")
    got = {r["traveler_id"]: (r["cluster_id"], r["cluster_size"], r["clients"])
           for r in traveler_identity_clusters(df).collect()}
    assert got == brute(rows)


def test_duplicate_profiles_to_delete_agree_with_repointing(spark, sf001):
    from bookingflow.plans import jobs
    verdicts = {r["traveler_id"]: r for r in jobs.restrict_delete_travelers(spark, sf001).collect()}
    moves = jobs.repoint_duplicate_travelers(spark, sf001)
    referenced = {}
    for r in moves.collect():
        referenced[r["old_traveler_id"]] = referenced.get(r["old_traveler_id"], 0) + 1
    assert {k: v["referencing_rows"] for k, v in verdicts.items()} == {k: referenced.get(k, 0) for k in verdicts}
    assert all(v["deletable"] == (v["referencing_rows"] == 0) for v in verdicts.values())

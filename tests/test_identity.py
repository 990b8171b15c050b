"""Identity clusters against a brute-force union-find over the same keys."""

from kassaflow import jobs
from tests.compare import data_dir, duck


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
    for cid, email, phone in rows:
        keys = []
        if email is not None and email.strip().lower():
            keys.append(("e", email.strip().lower()))
        digits = "".join(ch for ch in (phone or "") if ch in "0123456789")
        if len(digits) >= 10:
            keys.append(("p", digits[-10:]))
        for k in keys:
            if k in first_by_key:
                a, b = find(cid), find(first_by_key[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_by_key[k] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    out = {}
    for group in members.values():
        for cid in group:
            out[cid] = (min(group), len(group))
    return out


def test_clusters_match_union_find(spark):
    folder = data_dir("odd")
    rows = duck(folder).execute("SELECT customer_id, email, phone FROM customers").fetchall()
    want = brute_clusters(rows)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, folder).collect()}
    assert got == want


def test_long_chain_converges_to_smallest_id(spark):
    from kassaflow.operators.components import connected_components

    n = 200
    records = spark.createDataFrame([(i,) for i in range(n)], "id long")
    # Record i and i+1 share key k<i>: one chain through all records, in shuffled id order.
    order = list(range(n))
    order = order[::2] + order[1::2][::-1]
    edges = spark.createDataFrame(
        [(order[i], f"k{i}") for i in range(n - 1)] + [(order[i + 1], f"k{i}") for i in range(n - 1)],
        "id long, key string")
    got = {r.id: r.component for r in connected_components(records, edges, "id").collect()}
    assert set(got.values()) == {0} and len(got) == n


def test_fuzzy_matches_on_made_up_records(spark):
    from kassaflow.plans.identity import fuzzy_customer_matches

    # Made-up customers: 1-2 differ by transliteration, 1-3 by a typo and a new email domain,
    # 4 shares 1's name but no contact, 5-6 share a phone but not a name.
    rows = [
        (1, "Арман", "Қасымов", "arman.kasymov77@mail.test", "+7 701 111 22 33"),
        (2, "Arman", "Kasymov", "ARMAN.KASYMOV77@mail.test ", "87011112233"),
        (3, "Armann", "Kasymov", "arman.kasymov77@corp.test", None),
        (4, "Arman", "Kasymov", "other@mail.test", "+7 777 000 00 00"),
        (5, "Dana", "Ospan", "d@x.test", "+7 705 555 44 33"),
        (6, "Aigul", "Sarsen", "a@x.test", "87055554433"),
        (7, None, None, "arman.kasymov77@mail.test", None),
    ]
    df = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, phone string")
    got = {r.customer_id: (r.match_id, r.matches) for r in fuzzy_customer_matches(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def within_one_typo(a, b):
    """At most one insertion, deletion, substitution or swap of neighbours parts the strings."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) > len(a):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) < 2 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1
                              and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


def test_names_two_typos_apart_do_not_match(spark):
    rows = [(i, name, None, "same@mail.test", None) for i, name in enumerate(
        ["Abcd", "Bcde", "Kemal", "Kmeal", "Kemall", "Timur", "Tumur", "Timu"])]
    from kassaflow.plans.identity import fuzzy_customer_matches

    df = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, phone string")
    got = {r.customer_id: r.match_id for r in fuzzy_customer_matches(df).collect()}
    assert got == {2: 2, 3: 2, 4: 2, 5: 5, 6: 5, 7: 5}


def test_fuzzy_groups_equal_pairwise_rule(spark):
    from pyspark.sql import functions as F

    from kassaflow.functions.keys import folded_key, phone_key
    from kassaflow.functions.names import latin_letters, name_key
    from kassaflow.plans.identity import fuzzy_customer_matches
    from kassaflow.sources.store import load

    customers = load(spark, data_dir("odd"), "customers")
    email = folded_key("email")
    keys = customers.select(
        "customer_id",
        name_key("first_name", "last_name").alias("name"),
        F.array(F.concat(F.lit("e:"), email),
                F.concat(F.lit("l:"), F.nullif(latin_letters(F.substring_index(email, "@", 1), keep_digits=True), F.lit(""))),
                F.concat(F.lit("p:"), phone_key("phone"))).alias("contacts")).collect()
    names = {r.customer_id: r.name for r in keys}
    contacts = {r.customer_id: {c for c in r.contacts if c is not None} for r in keys}
    by_contact = {}
    for cid, cs in contacts.items():
        for c in cs:
            by_contact.setdefault(c, []).append(cid)
    parent = {cid: cid for cid in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in by_contact.values():
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                if names[a] and names[b] and within_one_typo(names[a], names[b]):
                    ra, rb = find(a), find(b)
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    want = {cid: (min(g), len(g)) for g in groups.values() if len(g) > 1 for cid in g}
    got = {r.customer_id: (r.match_id, r.matches) for r in fuzzy_customer_matches(customers).collect()}
    assert got == want

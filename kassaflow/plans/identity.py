"""Customer identity: records linked by a shared contact, and probable duplicates by name and contact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.functions.keys import folded_key, phone_key
from kassaflow.functions.names import latin_letters, name_key, one_typo_apart, typo_keys
from kassaflow.operators.components import connected_components
from kassaflow.operators.sequence import materialize


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """``customer_id, cluster_id, cluster_size``: groups linked by equal email or phone keys.

    Email key: trimmed and lower-cased email. Phone key: the last ten ASCII digits.
    The two key spaces are kept apart by a prefix. ``cluster_id`` is the smallest
    customer id of the cluster.
    """
    # Both keys come from one array: a filter on the exploded column doesn't make the keys a second time.
    keys = F.array(F.concat(F.lit("e:"), folded_key("email")), F.concat(F.lit("p:"), phone_key("phone")))
    edges = customers.select("customer_id", F.explode(keys).alias("key")).where(F.col("key").isNotNull())
    return _with_sizes(connected_components(customers.select("customer_id"), edges, record="customer_id")).select(
        "customer_id", F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size"))


def _with_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``; both sides of the join are written, so that Spark can split it at a large component."""
    components = materialize(components, "components")
    sizes = materialize(components.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component_sizes")
    return components.join(sizes, "component")


@dataclass(frozen=True)
class MergeResult:
    """``merged``: one row per person with ``records`` and ``orders``; the two tables after the merge; and
    ``replaced``: ``customer_id, surviving_id`` of every record that went into another."""

    merged: DataFrame
    customers: DataFrame
    order_headers: DataFrame
    replaced: DataFrame


def merge_duplicate_customers(customers: DataFrame, order_headers: DataFrame) -> MergeResult:
    """One record for each cluster of ``customer_identity_clusters``, with the orders of all its records.

    The record keeps the cluster's smallest id and its earliest registration time. Names come together from the
    newest record that has a first name, email and phone each from the newest record that has one, all other columns
    from the newest record. Newest is the latest registration, an unknown time last, ties by largest id. Where no
    record has a value, the newest one's stays, so a record without duplicates doesn't change. A cluster's contacts
    all come from its own records, so a second merge finds nothing to do.

    Orders of unknown or NULL customers keep their customer id.
    """
    clusters = materialize(customer_identity_clusters(customers).select("customer_id", "cluster_id"), "clusters")
    age = F.struct(F.col("created_at").isNotNull().alias("dated"), "created_at", "customer_id")

    def newest(value: Column | str, filled: str) -> Column:
        """``value`` of the newest record with ``filled``; the newest of all where none has it."""
        has_it = F.length(filled) > 0
        return F.max_by(value, F.struct(F.coalesce(has_it, F.lit(False)).alias("filled"), age.alias("age")))

    other = [c for c in customers.columns if c not in ("customer_id", "first_name", "last_name", "email", "phone", "created_at")]
    records = customers.join(clusters, "customer_id").groupBy("cluster_id").agg(
        newest(F.struct("first_name", "last_name"), "first_name").alias("name"),
        newest("email", "email").alias("email"), newest("phone", "phone").alias("phone"),
        F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("records"),
        *[F.max_by(c, age).alias(c) for c in other])
    per_customer = order_headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    orders = per_customer.join(clusters, "customer_id").groupBy("cluster_id").agg(F.sum("orders").alias("orders"))
    merged = materialize(records.join(orders, "cluster_id", "left").select(
        F.col("cluster_id").alias("customer_id"), "name.first_name", "name.last_name", "email", "phone", "created_at",
        *other, "records", F.coalesce("orders", F.lit(0)).alias("orders")), "merged_customers")

    replaced = materialize(clusters.where("customer_id != cluster_id").select(
        "customer_id", F.col("cluster_id").alias("surviving_id")), "replaced_customers")
    moved = order_headers.join(replaced, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("surviving_id", "customer_id"))
    return MergeResult(merged.drop(*other), merged.select(*customers.columns), moved.select(*order_headers.columns), replaced)


def contact_keys(email: Column, phone: Column) -> Column:
    """What a record can share with another: its email, the email's local part, its phone; without unknown ones."""
    email = folded_key(email)
    local = F.nullif(latin_letters(F.substring_index(email, "@", 1), keep_digits=True), F.lit(""))
    return F.filter(F.array(F.concat(F.lit("e:"), email), F.concat(F.lit("l:"), local),
                            F.concat(F.lit("p:"), phone_key(phone))), lambda c: c.isNotNull())


def _keys_match(name: Column, other_name: Column, contacts: Column, other_contacts: Column) -> Column:
    return F.arrays_overlap(contacts, other_contacts) & one_typo_apart(name, other_name)


def records_match(one: Column, other: Column) -> Column:
    """Whether ``fuzzy_customer_matches`` would join two records (structs of names, email and phone) seen alone."""
    names = [name_key(r["first_name"], r["last_name"]) for r in (one, other)]
    contacts = [contact_keys(r["email"], r["phone"]) for r in (one, other)]
    return _keys_match(*names, *contacts)


def with_match(pairs: DataFrame, one: str, other: str, name: str) -> DataFrame:
    """``pairs`` with ``name``: whether ``records_match`` holds for the records in columns ``one`` and ``other``.

    The records' keys become columns first. Comparing two names refers to their keys once for every letter, and each
    reference to an expression would make the key anew.
    """
    keyed = pairs.select("*", *[key.alias(f"__{part}_{side}") for side, r in enumerate((F.col(one), F.col(other)))
                                for part, key in (("name", name_key(r["first_name"], r["last_name"])),
                                                  ("contacts", contact_keys(r["email"], r["phone"])))])
    return keyed.select(*pairs.columns, _keys_match(
        *[F.col(f"__{part}_{side}") for part in ("name", "contacts") for side in (0, 1)]).alias(name))


def fuzzy_customer_matches(customers: DataFrame) -> DataFrame:
    """Customer records that are probably the same person: ``customer_id, match_id, matches``.

    Two records match when their names agree up to one typo after transliteration
    to Latin letters and word order is ignored, and they share a contact: the
    normalised email, the email's local part (transliterated, digits kept), or the
    phone's last ten digits. Each
    record emits one key per (name variant, contact) combination for contacts held by several, and groups are
    connected components over those keys, so no record pairs are ever formed.
    ``match_id`` is the smallest id of the group; only groups of two or more
    records are returned.
    """
    keyed = (customers.select("customer_id", name_key("first_name", "last_name").alias("__name"),
                              contact_keys(F.col("email"), F.col("phone")).alias("__contacts"))
             .where(F.col("__name").isNotNull()).select("customer_id", "__name", F.explode("__contacts").alias("__c")))
    keyed = materialize(keyed, "contacts")
    # Both sides are written first, so that Spark can split the join at a contact that many records share.
    shared = materialize(keyed.groupBy("__c").agg(F.countDistinct("customer_id").alias("__holders"))
                         .where("__holders > 1"), "contact_holders")
    # Name variants are only made for contacts that can link anything.
    keyed = materialize(keyed.join(shared.select("__c"), "__c", "left_semi"), "shared_contacts")
    variants = (keyed.select("customer_id", "__c", F.explode(typo_keys(F.col("__name"))).alias("__v"))
                .select("customer_id", "__v.needs_whole", F.concat_ws("|", "__v.text", "__c").alias("key")))
    whole = keyed.select(F.concat_ws("|", "__name", "__c").alias("key")).distinct()
    edges = (variants.where("not needs_whole").select("customer_id", "key")
             .unionByName(variants.where("needs_whole").join(whole, "key", "left_semi").select("customer_id", "key")))
    groups = _with_sizes(connected_components(customers.select("customer_id"), edges, record="customer_id"))
    return groups.where("size >= 2").select(
        "customer_id", F.col("component").alias("match_id"), F.col("size").alias("matches"))

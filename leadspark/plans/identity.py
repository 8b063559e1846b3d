"""Identity resolution: which CRM contact is behind each payment, booking, survey and meeting guest.

Every matcher is a ``tiered_match`` over candidate tables reduced per key first,
so records never fan out over contacts that share an email or phone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.functions import cleaning as C
from leadspark.operators.matching import Tier, tiered_match, unique_key_map
from leadspark.operators.containment import names_within
from leadspark.operators.ranking import earliest_by_key

MONEY = "decimal(18,2)"
CONTACT_ENTITY = ("location_id", "contact_id")
FAR_FUTURE_MICROS = 2**62


def last_seen_first(*ids: str) -> F.Column:
    """Preference for the latest last-seen contact, then for the smallest ids in the given order."""
    return F.struct(F.coalesce(-F.unix_micros("last_seen_at"), F.lit(FAR_FUTURE_MICROS)).alias("r"), *(F.col(c) for c in ids))


def _lowest_key_pref() -> F.Column:
    return F.struct(F.col("location_id"), F.col("contact_id"))


def contact_candidates(contacts: DataFrame, key: F.Column, pref: F.Column) -> DataFrame:
    return contacts.select(key.alias("key"), "location_id", "contact_id", pref.alias("pref"))


def _confidence_by_count() -> F.Column:
    return (
        F.when(F.col("contact_id").isNull(), "none")
        .when(F.col("candidate_count") == 1, "high")
        .otherwise("medium")
    )


def invitee_contact_match(invitees: DataFrame, contacts: DataFrame) -> DataFrame:
    """Booking invitees to contacts: exact email 1.00, canonical email 0.95."""
    recs = invitees.select("invitee_id", "event_id", "invitee_email").withColumn(
        "_canon", C.email_canon("invitee_email")
    )
    pref = last_seen_first("contact_id", "location_id")
    tiers = [
        Tier("exact_email", 1.00, F.col("invitee_email"), contact_candidates(contacts, F.col("email_norm"), pref)),
        Tier("canonical_email", 0.95, F.col("_canon"), contact_candidates(contacts, F.col("email_canon"), pref)),
    ]
    m = tiered_match(recs, ["invitee_id"], tiers, CONTACT_ENTITY)
    return m.select(
        "invitee_id", "event_id", "invitee_email", "location_id", "contact_id",
        F.coalesce(F.col("match_method"), F.lit("unmatched")).alias("match_method"),
        F.coalesce(F.col("match_score"), F.lit(0).cast("decimal(3,2)")).alias("match_score"),
        "candidate_count",
        _confidence_by_count().alias("confidence"),
    )


def survey_contact_match(responses: DataFrame, contacts: DataFrame) -> DataFrame:
    """Survey responses to contacts: exact email 1.00, canonical 0.95, answered phone 0.90."""
    recs = responses.select("response_id", "email", "phone_last10").withColumn("_canon", C.email_canon("email"))
    pref = last_seen_first("contact_id", "location_id")
    tiers = [
        Tier("exact_email", 1.00, F.col("email"), contact_candidates(contacts, F.col("email_norm"), pref)),
        Tier("canonical_email", 0.95, F.col("_canon"), contact_candidates(contacts, F.col("email_canon"), pref)),
        Tier("phone", 0.90, F.col("phone_last10"), contact_candidates(contacts, F.col("phone_last10"), pref)),
    ]
    m = tiered_match(recs, ["response_id"], tiers, CONTACT_ENTITY)
    return m.select(
        "response_id", "location_id", "contact_id",
        F.coalesce(F.col("match_method"), F.lit("unmatched")).alias("match_method"),
        F.coalesce(F.col("match_score"), F.lit(0).cast("decimal(3,2)")).alias("match_score"),
        "candidate_count",
    )


def payment_records(card: DataFrame, checkout: DataFrame) -> DataFrame:
    """Card charges and checkout transactions with the identity keys each tier reads."""
    card_recs = card.select(
        F.lit("card").alias("platform"),
        F.col("charge_id").alias("payment_id"),
        F.col("billing_email").alias("email_norm"),
        C.phone_last10("billing_phone").alias("phone_last10"),
        F.col("customer_email").alias("cust_email"),
        C.phone_last10("customer_phone").alias("cust_phone10"),
        F.lit(None).cast("string").alias("name_key"),
    )
    checkout_recs = checkout.select(
        F.lit("checkout").alias("platform"),
        F.col("transaction_id").alias("payment_id"),
        F.col("fan_email").alias("email_norm"),
        C.phone_last10("fan_phone").alias("phone_last10"),
        F.lit(None).cast("string").alias("cust_email"),
        F.lit(None).cast("string").alias("cust_phone10"),
        C.name_norm(F.col("fan_name"), F.lit("")).alias("name_key"),
    )
    return card_recs.unionByName(checkout_recs).withColumn("email_canon", C.email_canon("email_norm"))


def payment_contact_bridge(
    card: DataFrame, checkout: DataFrame, contacts: DataFrame, conversations: DataFrame
) -> DataFrame:
    """Every payment linked to a contact by ordered identity tiers; one row per payment."""
    recs = payment_records(card, checkout)
    pref = _lowest_key_pref()
    is_checkout = F.col("platform") == "checkout"

    conv_map = unique_key_map(
        conversations.where(F.col("contact_id").isNotNull()),
        F.col("email_norm"),
        F.struct("location_id", "contact_id"),
    ).select("key", F.col("value.location_id"), F.col("value.contact_id"), F.struct(F.lit(0)).alias("pref"))
    named = contacts.where(F.col("name_norm").contains(" ") & (F.length("name_norm") >= 6))
    name_map = unique_key_map(named, F.col("name_norm"), F.struct("location_id", "contact_id")).select(
        "key", F.col("value.location_id"), F.col("value.contact_id"), F.struct(F.lit(0)).alias("pref")
    )
    tiers = [
        Tier("exact_email", 1.00, F.col("email_norm"), contact_candidates(contacts, F.col("email_norm"), pref)),
        Tier("phone", 1.00, F.col("phone_last10"), contact_candidates(contacts, F.col("phone_last10"), pref)),
        Tier("canonical_email", 0.95, F.col("email_canon"), contact_candidates(contacts, F.col("email_canon"), pref)),
        Tier("card_customer_email", 0.90, F.col("cust_email"), contact_candidates(contacts, F.col("email_norm"), pref)),
        Tier("card_customer_phone", 0.90, F.col("cust_phone10"), contact_candidates(contacts, F.col("phone_last10"), pref)),
        Tier("conversation_email", 0.88, F.when(is_checkout, F.col("email_norm")), conv_map),
        Tier("unique_name", 0.82, F.when(is_checkout, F.col("name_key")), name_map),
    ]
    m = tiered_match(recs, ["platform", "payment_id"], tiers, CONTACT_ENTITY)
    email_only = F.col("match_method").isNull() & F.col("email_norm").isNotNull()
    method = F.when(email_only, "email_only").otherwise(F.coalesce(F.col("match_method"), F.lit("unmatched")))
    score = F.when(email_only, F.lit(0.80).cast("decimal(3,2)")).otherwise(
        F.coalesce(F.col("match_score"), F.lit(0).cast("decimal(3,2)"))
    )
    status = (
        F.when(F.col("match_method").isNotNull() & (F.col("candidate_count") > 1), "ambiguous")
        .when(F.col("match_method").isNotNull() | email_only, "matched")
        .otherwise("unmatched")
    )
    return m.select(
        "platform", "payment_id", "location_id", "contact_id",
        method.alias("match_method"), score.alias("match_score"), "candidate_count", status.alias("match_status"),
    )


# What a meeting guest and a contact may share: the fields that must be equal, the tier that this proves, and the sign
# with which the contacts found so are counted. Contacts found by several tiers are added with each and taken off again
# with what the tiers have in common, so the sum counts every contact once. An equal email is an equal mailbox, too.
GUEST_LOOKUPS = (
    (("email",), 1, 0),
    (("mailbox",), 2, 1),
    (("domain", "first"), 3, 1),
    (("mailbox", "domain", "first"), None, -1),
    (("domain", "full"), 4, 1),
    (("domain", "first", "full"), None, -1),
    (("mailbox", "domain", "full"), None, -1),
    (("mailbox", "domain", "first", "full"), None, 1),
)


def _lookup_key(fields: Sequence[str], **given: F.Column) -> F.Column:
    """The fields' names and values as one key; NULL if any value is."""
    values = [given.get(f, F.col(f)) for f in fields]
    return F.when(reduce(and_, [v.isNotNull() for v in values]), F.array(F.lit(" ".join(fields)), *values))


def meeting_participant_match(
    participants: DataFrame, contacts: DataFrame, free_domains: Sequence[str] = C.FREE_MAIL_DOMAINS
) -> DataFrame:
    """External meeting participants to contacts.

    Tiers: exact email 1.00, canonical 0.95, same non-free domain and equal first
    name 0.75, same non-free domain and the contact's full name inside the
    participant name 0.60. ``candidate_count`` counts distinct contacts over all
    tiers. Contacts are reduced to one count and one best contact per shared key
    first, so a large company's guests never meet each of its contacts.
    """
    free = [d.lower() for d in free_domains]
    parts = (
        participants.where(F.col("is_external") & F.col("participant_email").isNotNull())
        .select("meeting_id", "participant_email", "participant_name", "participant_domain")
        .groupBy("meeting_id", "participant_email")
        .agg(F.max("participant_name").alias("participant_name"), F.max("participant_domain").alias("domain"))
    )
    name = F.lower(C.blank_to_null("participant_name"))
    parts = parts.select(
        "meeting_id", "participant_email", F.col("participant_email").alias("email"), C.email_canon("participant_email").alias("mailbox"),
        F.when(~F.col("domain").isin(*free), F.lower("domain")).alias("domain"),
        F.substring_index(name, " ", 1).alias("first"), name.alias("text"),
    )
    cons = contacts.select(
        "location_id", "contact_id", F.col("email_norm").alias("email"), F.col("email_canon").alias("mailbox"), "last_seen_at",
        F.lower(C.email_domain("email_norm")).alias("domain"),
        F.lower(C.strip_all("first_name")).alias("first"),
        F.lower(C.blank_to_null(F.concat_ws(" ", C.blank_to_null("first_name"), C.blank_to_null("last_name")))).alias("full"),
    )
    key = ["meeting_id", "participant_email"]
    found = cons.select(
        F.explode(F.array_compact(F.array(*(_lookup_key(fields) for fields, _, _ in GUEST_LOOKUPS)))).alias("key"),
        "location_id", "contact_id", last_seen_first("contact_id", "location_id").alias("c"),
    ).groupBy("key").agg(F.count_if(F.col("location_id").isNotNull() & F.col("contact_id").isNotNull()).alias("n"), F.min("c").alias("c"))

    named = names_within(parts.select(F.col("domain").alias("within"), "text"), cons.select(F.col("domain").alias("within"), F.col("full").alias("name")))
    named = named.groupBy(F.col("within").alias("domain"), "text").agg(F.collect_list("name").alias("names"))

    def asked(by_name: bool, **given: F.Column) -> F.Column:
        return F.array(*(
            F.struct(_lookup_key(fields, **given).alias("key"), F.lit(tier).cast("int").alias("tier"), F.lit(sign).alias("sign"))
            for fields, tier, sign in GUEST_LOOKUPS if ("full" in fields) == by_name
        ))

    by_names = F.flatten(F.transform(F.coalesce("names", F.array().cast("array<string>")), lambda full: asked(True, full=full)))
    probes = parts.join(named, ["domain", "text"], "left").select(*key, F.inline(F.concat(asked(False), by_names)))
    best = probes.where(F.col("key").isNotNull()).join(found, "key").groupBy(*key).agg(
        F.sum(F.col("sign") * F.col("n")).alias("candidate_count"),
        F.min(F.when(F.col("tier").isNotNull(), F.struct("tier", "c.*"))).alias("b"),
    )
    scores = F.create_map(F.lit(1), F.lit(1.00), F.lit(2), F.lit(0.95), F.lit(3), F.lit(0.75), F.lit(4), F.lit(0.60))
    methods = F.create_map(
        F.lit(1), F.lit("exact_email"), F.lit(2), F.lit("canonical_email"), F.lit(3), F.lit("domain_first_name"),
        F.lit(4), F.lit("domain_name_contains"),
    )
    out = parts.join(best, key, "left")
    score = scores[F.col("b.tier")].cast("decimal(3,2)")
    n = F.coalesce(F.col("candidate_count"), F.lit(0))
    confidence = (
        F.when(F.col("b").isNull(), "none")
        .when((score >= 0.95) & (n == 1), "high")
        .when((score >= 0.75) & (n <= 2), "medium")
        .otherwise("low")
    )
    return out.select(
        "meeting_id", "participant_email",
        F.col("b.location_id").alias("location_id"),
        F.col("b.contact_id").alias("contact_id"),
        F.coalesce(methods[F.col("b.tier")], F.lit("unmatched")).alias("match_method"),
        F.coalesce(score, F.lit(0).cast("decimal(3,2)")).alias("match_score"),
        n.cast("int").alias("candidate_count"),
        confidence.alias("confidence"),
    )


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    return earliest_by_key(df, keys, order)

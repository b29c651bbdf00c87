"""DuckDB SQL defining the expected results of the master data queries."""

from chronoloom.plans.accounts.sql import CURRENT_HOLDERS
from chronoloom.plans.phones.sql import (
    CURRENT_BRIDGE,
    CUSTOMERS,
    CUSTOMER_PHONES,
    IS_CURRENT,
    IS_GOOD,
    IS_PHONE,
    REKEYED_CONTACTS,
    SOURCES,
)

GOLDEN_PARTY_RECORD = f"""
    WITH records AS (
        SELECT *, if(regexp_matches(counterparty_name, '[^ ]'), list_position({SOURCES}, src_cd), NULL) AS place
        FROM counterparty WHERE {IS_CURRENT}),
    masters AS (SELECT counterparty_rk FROM records WHERE src_cd = 'MDMP'),
    members AS (
        SELECT counterparty_rk, counterparty_rk AS mdm_customer_rk FROM masters
        UNION
        SELECT counterparty_rk, uniq_counterparty_rk FROM {CURRENT_BRIDGE} WHERE uniq_counterparty_rk IN (FROM masters))
    SELECT mdm_customer_rk,
           first(counterparty_name ORDER BY place, processed_dttm DESC, counterparty_name)
               FILTER (place > 0) AS best_name,
           first(src_cd ORDER BY place) FILTER (place > 0) AS name_src_cd,
           min(counterparty_open_date) AS first_open_date, count(DISTINCT counterparty_rk) AS n_members,
           count(DISTINCT counterparty_type_cd) > 1 AS type_conflict
    FROM members JOIN records USING (counterparty_rk) GROUP BY mdm_customer_rk"""

CUSTOMER_PROFILE = f"""
    WITH phones AS (
        SELECT counterparty_rk, count(DISTINCT contact_desc) AS n_all,
               count(DISTINCT contact_desc) FILTER ({IS_GOOD}) AS n_good
        FROM {REKEYED_CONTACTS} WHERE {IS_CURRENT} AND {IS_PHONE} GROUP BY ALL),
    accounts AS (
        SELECT counterparty_rk, count(*) AS n_open FROM {CURRENT_HOLDERS}
        WHERE account_num IN (SELECT account_num FROM bank_account WHERE {IS_CURRENT} AND dict_status_cd <> 'CLS')
        GROUP BY ALL)
    SELECT counterparty_rk AS mdm_customer_rk, coalesce(n_all, 0) AS n_phones, coalesce(n_good, 0) AS n_good_phones,
           coalesce(n_open, 0) AS n_open_accounts, n_open_accounts > 0 AND n_good_phones = 0 AS unreachable
    FROM {CUSTOMERS} LEFT JOIN phones USING (counterparty_rk) LEFT JOIN accounts USING (counterparty_rk)"""

# DuckDB's `levenshtein` counts bytes, so each Cyrillic letter is first mapped to a byte not used in lowercase names.
# Two edits change a string's letter set by at most four letters, so a bitmask prefilter prunes most candidate pairs.
SIMILAR_PARTY_NAMES = f"""
    WITH names AS (
        SELECT replace(replace(lower(counterparty_name), 'ё', 'е'), ' ', '') AS name,
               count(DISTINCT counterparty_rk) AS parties
        FROM counterparty WHERE src_cd = 'MDMP' AND {IS_CURRENT} GROUP BY ALL),
    spelled AS MATERIALIZED (
        SELECT *, translate(name, 'абвгдежзийклмнопрстуфхцчшщъыьэюя', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ[]^`|~') AS letters,
               list_bit_or([1::BIGINT << (unicode(letter) & 31) FOR letter IN string_split(name, '')]) AS letter_set
        FROM names WHERE length(name) >= 10),
    plausible AS MATERIALIZED (
        SELECT a, b FROM spelled a JOIN spelled b ON bit_count(xor(a.letter_set, b.letter_set)) <= 4
        WHERE a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2)
    SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.letters, b.letters)::INT AS distance,
           a.parties AS parties_a, b.parties AS parties_b
    FROM plausible WHERE distance <= 2"""

MASTER_KEY_RESOLUTION = f"""
    WITH RECURSIVE parents AS (
        SELECT counterparty_rk,
               first(uniq_counterparty_rk ORDER BY effective_from_date DESC, uniq_counterparty_rk) AS parent_rk
        FROM {CURRENT_BRIDGE} WHERE counterparty_rk <> uniq_counterparty_rk GROUP BY ALL),
    resolved AS (
        SELECT counterparty_rk, parent_rk AS final_rk, 1 AS hops FROM parents
        WHERE parent_rk NOT IN (SELECT counterparty_rk FROM parents)
        UNION ALL
        SELECT p.counterparty_rk, final_rk, hops + 1 FROM parents p JOIN resolved r ON r.counterparty_rk = p.parent_rk)
    SELECT *, final_rk IS NULL AS in_cycle FROM parents LEFT JOIN resolved USING (counterparty_rk)"""

HOUSEHOLD_CLUSTERS = f"""
    WITH RECURSIVE held AS (
        SELECT DISTINCT mdm_customer_rk, phone_num FROM {CUSTOMER_PHONES}
        WHERE {IS_CURRENT} AND contact_type_cd <> 'MobileWorkNumber'),
    connecting AS (
        FROM held WHERE regexp_matches(phone_num, '[0-9]') QUALIFY count(*) OVER (PARTITION BY phone_num) <= 10),
    neighbours AS (
        SELECT a.mdm_customer_rk AS relative, b.mdm_customer_rk AS further
        FROM connecting a JOIN connecting b USING (phone_num)),
    reached AS (
        SELECT mdm_customer_rk, mdm_customer_rk AS relative FROM held
        UNION
        SELECT mdm_customer_rk, further FROM reached JOIN neighbours USING (relative))
    SELECT mdm_customer_rk, min(relative) AS household_rk, count(*) AS household_size FROM reached GROUP BY ALL"""

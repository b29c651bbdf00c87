"""DuckDB reference queries for the phone history steps."""

from chronoloom.plans.phones.sql import (
    SCORED_CONTACTS,
    IS_INDIVIDUAL,
    REKEYED_CONTACTS,
    SOURCES,
)

_VERSION_COLUMNS = "counterparty_rk, contact_type_cd, contact_desc, effective_from_date, effective_to_date"

MASTER_INDIVIDUALS = f"""
    SELECT counterparty_rk, effective_from_date, effective_to_date, counterparty_type_cd, src_cd
    FROM counterparty WHERE src_cd = 'MDMP' AND {IS_INDIVIDUAL}"""

SOURCE_PRIORITY = f"""
    SELECT {_VERSION_COLUMNS}, src_cd, (5000 - 1000 * list_position({SOURCES}, src_cd))::INT AS src_cd_value
    FROM counterparty_contact"""

CONTACT_ROLE_FLAGS = f"""
    SELECT {_VERSION_COLUMNS}, contact_type_cd IS NOT DISTINCT FROM 'NotificPhone' AS notification_flg,
           contact_type_cd IS NOT DISTINCT FROM 'ATMPhone' AS atm_flg
    FROM counterparty_contact"""

MASTER_CONTACTS = f"SELECT * FROM {REKEYED_CONTACTS} WHERE src_cd_original = 'MDMP'"
RESOLVE_CONTACTS = f"SELECT * FROM {REKEYED_CONTACTS} WHERE src_cd_original <> 'MDMP'"
DUPLICATE_PHONES = f"SELECT {_VERSION_COLUMNS}, duplication_flg FROM {SCORED_CONTACTS}"
PHONE_OWNERS = f"SELECT {_VERSION_COLUMNS}, duplication_flg, value_1, main_dup_flg FROM {SCORED_CONTACTS}"
MAIN_PHONES = (
    f"SELECT {_VERSION_COLUMNS}, value_2, main_phone_flg FROM {SCORED_CONTACTS}"
)

TRUST_CHANGES = f"""
    SELECT * FROM (SELECT DISTINCT {_VERSION_COLUMNS}, trust_system_flg FROM counterparty_contact)
    QUALIFY [trust_system_flg] IS DISTINCT FROM lag([trust_system_flg]) OVER (
        PARTITION BY counterparty_rk, contact_type_cd, contact_desc
        ORDER BY effective_from_date NULLS FIRST, effective_to_date NULLS FIRST, trust_system_flg NULLS FIRST)"""

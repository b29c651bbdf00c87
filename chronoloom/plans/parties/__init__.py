"""Party master data: golden records, customer profiles, duplicate detection, households and bridge table maintenance."""

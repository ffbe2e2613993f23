-- One row per phone number of each document; NULL or empty arrays give one NULL row.
SELECT person_id, firstName, lastName, gender, age, address, p.ph AS phoneNumbers, emails, updatedAt
FROM person_docs
CROSS JOIN LATERAL (SELECT unnest(CASE WHEN len(phoneNumbers) > 0 THEN phoneNumbers
                                       ELSE [NULL::STRUCT(type VARCHAR, number VARCHAR)] END) AS ph) p

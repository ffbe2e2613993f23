-- Person documents fully flattened: one row per phone and e-mail pairing, NULL for empty arrays.
SELECT person_id, firstName, lastName, gender, age, e.email AS emails, updatedAt,
       address.streetAddress AS address_streetAddress, address.city AS address_city,
       address.state AS address_state, address.postalCode AS address_postalCode,
       p.ph.type AS phoneNumbers_type, p.ph.number AS phoneNumbers_number
FROM person_docs
CROSS JOIN LATERAL (SELECT unnest(CASE WHEN len(phoneNumbers) > 0 THEN phoneNumbers
                                       ELSE [NULL::STRUCT(type VARCHAR, number VARCHAR)] END) AS ph) p
CROSS JOIN LATERAL (SELECT unnest(CASE WHEN len(emails) > 0 THEN emails ELSE [NULL::VARCHAR] END) AS email) e

-- Person documents with the address struct spread into address_* columns, placed last.
SELECT person_id, firstName, lastName, gender, age, phoneNumbers, emails, updatedAt,
       address.streetAddress AS address_streetAddress, address.city AS address_city,
       address.state AS address_state, address.postalCode AS address_postalCode
FROM person_docs

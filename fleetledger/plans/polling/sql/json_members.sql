-- The members of every stored JSON object, with their places in the text. Repeated keys are all listed.
-- uses: json_documents
SELECT text, member.id AS place, member.key, member.value, member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS is_number,
       member.type = 'VARCHAR' AS is_string
FROM json_documents, json_each(document) AS member
WHERE kind = 'OBJECT'

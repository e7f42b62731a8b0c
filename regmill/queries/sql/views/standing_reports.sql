SELECT * FROM {{transaction_reports}} AS sent
WHERE action_type = 'NEW' AND NOT EXISTS (
    SELECT 1 FROM {{transaction_reports}} AS cancel
    WHERE cancel.action_type = 'CXL'
      AND cancel.executing_party_lei = sent.executing_party_lei
      AND cancel.transaction_id = sent.transaction_id
)

SELECT reporter_lei AS lei, other_cp_lei AS neighbour, trade_id
FROM {{trade_reports}} WHERE reporter_lei <> other_cp_lei
UNION
SELECT other_cp_lei, reporter_lei, trade_id
FROM {{trade_reports}} WHERE reporter_lei <> other_cp_lei

SELECT file_path, coalesce(reason, 'accepted') AS outcome, count(*) AS num_lines FROM {{validated_lines}} GROUP BY ALL

SELECT assignment_id,
       strftime(created_at, '%Y-%m-%d') || ' ' || strftime(created_at + INTERVAL (-300) MINUTE, '%H:%M:%S')
         AS created_date,
       coalesce(strftime(updated_at, '%Y-%m-%d') || ' ' || strftime(updated_at + INTERVAL (-300) MINUTE, '%H:%M:%S'),
                ' ') AS updated_date
FROM assignments

SELECT series, issue, para_pos, bucket, weight FROM {{paragraph_weights}} WHERE side = 'train'
